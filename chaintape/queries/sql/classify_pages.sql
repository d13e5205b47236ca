SELECT DISTINCT load_id, symbol, download_ts, kind, attempt,
       CASE WHEN final_url = requested_url THEN 'ok'
            WHEN final_url LIKE '%lookup%' THEN 'lookup' ELSE 'not_found' END AS status
FROM page_loads
