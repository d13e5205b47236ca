-- with: buckets, bucketed
WITH traded AS (SELECT * FROM bucketed WHERE volume > 0),
cells AS (
    SELECT symbol, unnest((SELECT list(bucket_start) FROM buckets)) AS bucket_start
    FROM (SELECT DISTINCT symbol FROM traded)
), totals AS (
    SELECT symbol, bucket_start, coalesce(sum(volume), 0)::BIGINT AS volume,
           count(DISTINCT download_date) AS traded_days
    FROM cells LEFT JOIN traded USING (symbol, bucket_start) GROUP BY ALL
)
SELECT *, volume / sum(volume) OVER whole AS volume_share,
       sum(volume) OVER (whole ORDER BY bucket_start) / sum(volume) OVER whole AS running_share
FROM totals WINDOW whole AS (PARTITION BY symbol)
