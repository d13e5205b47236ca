WITH expected AS (
    SELECT download_date, symbol, expiration_date,
           (count(*) OVER (PARTITION BY download_date, symbol))::INT AS expected_count
    FROM option_snapshots WHERE expiration_date IS NOT NULL GROUP BY download_date, symbol, expiration_date
), pulls AS (
    SELECT download_date, symbol, download_ts, max(expiration_date) AS last_held FROM option_snapshots GROUP BY ALL
)
SELECT download_date, symbol, download_ts, expected_count,
       list(expiration_date ORDER BY expiration_date) AS missing_dates,
       bool_and(last_held IS NULL OR expiration_date > last_held) AS is_truncated
FROM pulls JOIN expected USING (download_date, symbol)
ANTI JOIN option_snapshots USING (symbol, download_ts, expiration_date) GROUP BY ALL
