-- with: pulls
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY download_date, symbol ORDER BY download_ts)
              - row_number() OVER (PARTITION BY download_date, symbol, notice ORDER BY download_ts) AS run
    FROM pulls
)
SELECT download_date, symbol, min(download_ts) AS start_ts, max(download_ts) AS end_ts,
       count(*) AS pulls, notice AS source_time
FROM runs WHERE notice LIKE '%market open' GROUP BY download_date, symbol, notice, run
HAVING end_ts > start_ts + INTERVAL 15 MINUTE
