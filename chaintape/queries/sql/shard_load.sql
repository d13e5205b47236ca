-- with: shards
WITH counts AS (SELECT download_date, symbol, count(*) AS row_count FROM option_snapshots GROUP BY ALL)
SELECT download_date, symbol, shard, row_count,
       (sum(row_count) OVER (PARTITION BY download_date, shard))::BIGINT AS shard_rows,
       row_count / shard_rows AS row_share
FROM counts LEFT JOIN (SELECT * FROM shards WHERE is_latest) USING (symbol)
