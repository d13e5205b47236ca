-- with: bucketed, shards
WITH totals AS (SELECT download_date, symbol, bucket, sum(volume) AS volume FROM bucketed GROUP BY ALL),
scores AS (
    SELECT *, CASE WHEN volume >= 0 AND max(volume) OVER day > 0
                   THEN sqrt(volume / max(volume) OVER day) END AS score
    FROM totals LEFT JOIN (SELECT * FROM shards WHERE is_latest) USING (symbol)
    WINDOW day AS (PARTITION BY download_date, symbol)
)
SELECT download_date, symbol,
       row_number() OVER (PARTITION BY download_date ORDER BY shard NULLS LAST, symbol) AS row_no,
       coalesce(max(score) FILTER (bucket = 0), -1) AS b0945,
       coalesce(max(score) FILTER (bucket = 1), -1) AS b1000,
       coalesce(max(score) FILTER (bucket = 2), -1) AS b1015,
       coalesce(max(score) FILTER (bucket = 3), -1) AS b1030,
       coalesce(max(score) FILTER (bucket = 4), -1) AS b1045,
       coalesce(max(score) FILTER (bucket = 5), -1) AS b1100,
       coalesce(max(score) FILTER (bucket = 6), -1) AS b1115,
       coalesce(max(score) FILTER (bucket = 7), -1) AS b1130,
       coalesce(max(score) FILTER (bucket = 8), -1) AS b1145,
       coalesce(max(score) FILTER (bucket = 9), -1) AS b1200,
       coalesce(max(score) FILTER (bucket = 10), -1) AS b1215,
       coalesce(max(score) FILTER (bucket = 11), -1) AS b1230,
       coalesce(max(score) FILTER (bucket = 12), -1) AS b1245,
       coalesce(max(score) FILTER (bucket = 13), -1) AS b1300,
       coalesce(max(score) FILTER (bucket = 14), -1) AS b1315,
       coalesce(max(score) FILTER (bucket = 15), -1) AS b1330,
       coalesce(max(score) FILTER (bucket = 16), -1) AS b1345,
       coalesce(max(score) FILTER (bucket = 17), -1) AS b1400,
       coalesce(max(score) FILTER (bucket = 18), -1) AS b1415,
       coalesce(max(score) FILTER (bucket = 19), -1) AS b1430,
       coalesce(max(score) FILTER (bucket = 20), -1) AS b1445,
       coalesce(max(score) FILTER (bucket = 21), -1) AS b1500,
       coalesce(max(score) FILTER (bucket = 22), -1) AS b1515,
       coalesce(max(score) FILTER (bucket = 23), -1) AS b1530,
       coalesce(max(score) FILTER (bucket = 24), -1) AS b1545,
       coalesce(max(score) FILTER (bucket = 25), -1) AS b1600
FROM scores GROUP BY download_date, symbol, shard
