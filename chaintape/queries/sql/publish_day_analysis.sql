-- with: pulls
WITH tagged AS (
    SELECT *, count(*) FILTER (volume > 0)
              OVER (PARTITION BY download_date, symbol ORDER BY download_ts) AS run_tag
    FROM pulls
), runs AS (
    SELECT download_date, symbol, run_tag, count(*) AS pulls, min(download_ts) AS start_ts,
           max(download_ts) AS end_ts, greatest(0, max(volume)) AS volume
    FROM tagged GROUP BY ALL
)
SELECT *, CASE WHEN run_tag > 0 THEN (epoch_us(lead(start_ts) OVER day) - epoch_us(start_ts)) / 1e6
          END AS gap_s
FROM runs WINDOW day AS (PARTITION BY download_date, symbol ORDER BY run_tag)
