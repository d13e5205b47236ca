-- with: bucketed
SELECT download_date, symbol, bucket_start,
       first(underlying_price ORDER BY download_ts, row_id) FILTER (underlying_price IS NOT NULL) AS open_price,
       max(underlying_price) AS high_price, min(underlying_price) AS low_price,
       last(underlying_price ORDER BY download_ts, row_id) FILTER (underlying_price IS NOT NULL) AS close_price,
       sum(volume)::BIGINT AS volume
FROM bucketed GROUP BY ALL
