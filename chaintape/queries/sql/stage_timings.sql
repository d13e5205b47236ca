SELECT download_ts::DATE AS download_date, stage, count(*) AS timings, sum(elapsed_s) AS total_s,
       avg(elapsed_s) AS mean_s, max(elapsed_s) AS max_s
FROM crawl_timings GROUP BY ALL
