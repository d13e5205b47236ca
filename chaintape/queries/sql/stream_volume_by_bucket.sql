-- with: bucketed
SELECT download_date, symbol, bucket_start, sum(volume)::BIGINT AS volume, count(*) AS row_count
FROM bucketed GROUP BY ALL
