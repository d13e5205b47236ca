-- with: in_force, shards, buckets, bucketed
WITH expected AS (
    SELECT download_date, shard, symbol, unnest((SELECT list(bucket_start) FROM buckets)) AS bucket_start
    FROM in_force JOIN shards USING (list_date) SEMI JOIN option_snapshots USING (download_date)
), seen AS (SELECT DISTINCT download_date, symbol, bucket_start, true AS is_seen FROM bucketed)
SELECT download_date, shard, bucket_start, count(is_seen) AS symbols_seen, count(is_seen) = 0 AS is_dead
FROM expected LEFT JOIN seen USING (download_date, symbol, bucket_start) GROUP BY ALL
