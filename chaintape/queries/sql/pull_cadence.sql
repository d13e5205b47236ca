-- with: pulls
WITH gaps AS (
    SELECT *, epoch(download_ts - lag(download_ts) OVER (PARTITION BY download_date, symbol ORDER BY download_ts)) AS gap_s
    FROM pulls
)
SELECT download_date, symbol, count(*) AS pulls, min(download_ts) AS first_ts, max(download_ts) AS last_ts,
       avg(gap_s) AS mean_gap_s, median(gap_s) AS median_gap_s, max(gap_s) AS max_gap_s
FROM gaps GROUP BY ALL
