-- with: pulls
WITH gaps AS (
    SELECT *, epoch(download_ts - lag(download_ts) OVER (PARTITION BY download_date, symbol, volume > 0
                                                        ORDER BY download_ts)) AS gap_s
    FROM pulls
)
SELECT download_date, symbol, min(gap_s) FILTER (volume > 0) AS min_gap_s,
       max(gap_s) FILTER (volume > 0) AS max_gap_s
FROM gaps GROUP BY ALL
