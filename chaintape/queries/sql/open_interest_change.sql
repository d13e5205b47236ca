WITH days AS (
    SELECT download_date, symbol, contract_name,
           last(open_interest ORDER BY download_ts, row_id) FILTER (open_interest IS NOT NULL) AS open_interest,
           coalesce(sum(volume), 0)::BIGINT AS volume
    FROM option_snapshots GROUP BY ALL
)
SELECT *, lag(download_date) OVER by_day AS previous_date, lag(volume) OVER by_day AS previous_volume,
       open_interest - lag(open_interest) OVER by_day AS interest_change
FROM days WHERE open_interest IS NOT NULL
WINDOW by_day AS (PARTITION BY symbol, contract_name ORDER BY download_date)
