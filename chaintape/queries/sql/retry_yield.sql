WITH requests AS (
    SELECT symbol, download_ts, kind, requested_url, list(DISTINCT attempt) AS attempts,
           min(attempt) FILTER (final_url = requested_url) AS first_success
    FROM page_loads WHERE kind IN ('index', 'chain') GROUP BY ALL
)
SELECT kind, attempt, count(*) FILTER (list_contains(attempts, attempt)) AS tried,
       count(*) FILTER (first_success = attempt) AS first_successes,
       count(*) FILTER (first_success <= attempt) / count(*) AS success_share
FROM requests JOIN (SELECT DISTINCT kind, attempt FROM page_loads) USING (kind) GROUP BY ALL
