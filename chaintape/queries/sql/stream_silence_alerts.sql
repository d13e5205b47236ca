-- with: session_feed
SELECT download_date, symbol, download_ts AS last_pull_ts,
       lead(download_ts) OVER (PARTITION BY download_date, symbol ORDER BY download_ts) AS resumed_ts,
       epoch(coalesce(resumed_ts, download_date + TIME '16:15:00') - download_ts) AS silent_s
FROM (SELECT DISTINCT download_date, symbol, download_ts FROM session_feed) QUALIFY silent_s > 2700
