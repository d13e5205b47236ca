WITH loaded AS (
    SELECT symbol, download_ts, count(DISTINCT load_id) AS loads,
           count(DISTINCT load_id) FILTER (kind IN ('index', 'chain')
                                           AND final_url IS DISTINCT FROM requested_url) AS failed_loads
    FROM page_loads GROUP BY ALL
), timed AS (
    SELECT symbol, download_ts, sum(elapsed_s) AS total_s FROM crawl_timings
    WHERE stage = 'Total Time' AND symbol IS NOT NULL GROUP BY ALL
)
SELECT symbol, download_ts, coalesce(loads, 0) AS loads, coalesce(failed_loads, 0) AS failed_loads,
       total_s, total_s IS NOT NULL AS finished
FROM loaded FULL JOIN timed USING (symbol, download_ts)
