-- with: bucketed
WITH totals AS (
    SELECT download_date, symbol, bucket_start, sum(volume)::BIGINT AS volume FROM bucketed GROUP BY ALL
)
SELECT *, CASE WHEN volume >= 0 AND max(volume) OVER day > 0
               THEN sqrt(volume / max(volume) OVER day) ELSE -1 END AS score
FROM totals WINDOW day AS (PARTITION BY download_date, symbol)
