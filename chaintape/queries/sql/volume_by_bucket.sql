-- with: bucketed
SELECT download_date, symbol, bucket_start, sum(volume)::BIGINT AS volume, count(DISTINCT download_ts) AS pulls
FROM bucketed GROUP BY ALL
