-- with: buckets
SELECT symbol, contract_name, download_date + closes AS grid_ts, max(download_ts) AS download_ts,
       last(bid ORDER BY download_ts, row_id) AS bid, last(ask ORDER BY download_ts, row_id) AS ask,
       last(last_price ORDER BY download_ts, row_id) AS last_price,
       coalesce(sum(volume), 0)::BIGINT AS day_volume
FROM option_snapshots JOIN buckets ON download_ts - download_date::TIMESTAMP <= closes GROUP BY ALL
