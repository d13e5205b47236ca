WITH judged AS (
    SELECT *, lag(row_id) OVER in_order IS NULL OR coalesce(volume, 0) <> 0
              OR last_price IS DISTINCT FROM lag(last_price) OVER in_order
              OR bid IS DISTINCT FROM lag(bid) OVER in_order
              OR ask IS DISTINCT FROM lag(ask) OVER in_order
              OR open_interest IS DISTINCT FROM lag(open_interest) OVER in_order
              OR implied_volatility IS DISTINCT FROM lag(implied_volatility) OVER in_order AS is_kept
    FROM option_snapshots
    WINDOW in_order AS (PARTITION BY download_date, symbol, contract_name ORDER BY download_ts, row_id)
), runs AS (
    SELECT *, count(*) FILTER (is_kept) OVER (PARTITION BY download_date, symbol, contract_name
                                              ORDER BY download_ts, row_id) AS run
    FROM judged
)
SELECT row_id, symbol, contract_name, download_ts, volume, last_price, bid, ask,
       max(download_ts) OVER same_run AS last_seen_ts, count(*) OVER same_run AS row_count
FROM runs WINDOW same_run AS (PARTITION BY download_date, symbol, contract_name, run) QUALIFY is_kept
