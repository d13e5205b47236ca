-- with: pulls
WITH gaps AS (
    SELECT symbol, download_ts,
           epoch(download_ts - lag(download_ts) OVER (PARTITION BY download_date, symbol ORDER BY download_ts)) AS gap_s
    FROM pulls WHERE volume > 0
)
SELECT download_date, symbol, sum(volume)::BIGINT AS volume, count(*) AS pulls,
       count(*) FILTER (volume > 0) AS traded_pulls, min(gap_s) AS min_gap_s, max(gap_s) AS max_gap_s
FROM pulls LEFT JOIN gaps USING (symbol, download_ts) GROUP BY ALL
