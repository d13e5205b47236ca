-- with: pulls
WITH timed AS (
    SELECT *, try_strptime(regexp_extract(notice, '^Priced at ((1[0-2]|[1-9]):[0-5]\d [AP]M), market open$', 1),
                           '%-I:%M %p') AS priced,
           (hour(download_ts) * 60 + minute(download_ts) - hour(priced) * 60 - minute(priced))::INT AS delay
    FROM pulls
)
SELECT download_date, symbol, count(*) AS pulls, count(delay) AS timed_pulls,
       count(*) FILTER (delay = 15) AS delay_15_pulls, min(delay) AS min_delay,
       median(delay) AS median_delay, max(delay) AS max_delay
FROM timed GROUP BY ALL
