-- with: pulls
SELECT download_date, symbol, download_ts, volume,
       count(*) FILTER (volume > 0) OVER (PARTITION BY download_date, symbol ORDER BY download_ts) AS run_tag
FROM pulls
