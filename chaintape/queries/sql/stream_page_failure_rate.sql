WITH loads AS (
    SELECT DISTINCT load_id, kind, download_ts, final_url IS DISTINCT FROM requested_url AS has_failed,
           unnest([0, 15, 30, 45]) AS minutes_back
    FROM page_loads WHERE kind IN ('index', 'chain')
)
SELECT time_bucket(INTERVAL 15 MINUTE, download_ts) - INTERVAL (minutes_back) MINUTE AS period_start, kind,
       count(*) AS loads, count(*) FILTER (has_failed) AS failed_loads,
       count(*) FILTER (has_failed) / count(*) AS failure_rate
FROM loads GROUP BY ALL
