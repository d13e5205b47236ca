-- with: buckets, pulls
WITH spans AS (
    SELECT *, download_ts - download_date::TIMESTAMP AS finish,
           lag(finish, 1, INTERVAL 585 MINUTE) OVER (PARTITION BY download_date, symbol ORDER BY download_ts) AS start
    FROM pulls WHERE download_ts::TIME > TIME '09:45:00' AND download_ts::TIME <= TIME '16:15:00'
)
SELECT download_date, symbol, bucket_start,
       sum(traded * epoch(least(finish, closes) - greatest(start, opens)) / epoch(finish - start)) AS volume
FROM spans JOIN buckets ON start < closes AND finish > opens GROUP BY ALL
