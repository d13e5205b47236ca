WITH first_day AS (SELECT * FROM option_quotes QUALIFY download_date = min(download_date) OVER ()),
last_day AS (SELECT * FROM option_quotes QUALIFY download_date = max(download_date) OVER ()),
states AS (
    SELECT unnest([1, 2, 3]) AS write_no, * FROM first_day
    UNION ALL SELECT unnest([2, 3]), * FROM option_quotes
    UNION ALL SELECT 4, * FROM last_day
)
SELECT write_no, download_date, write_no = 3 AS refused, count(*) AS row_count,
       sum(cum_volume)::BIGINT AS cum_volume_sum, max(download_ts) AS last_download_ts
FROM states GROUP BY ALL
