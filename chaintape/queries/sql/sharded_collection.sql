-- with: collected
WITH highs AS (
    SELECT download_date, shard, symbol, contract_name, greatest(0, max(cum_volume)) AS high
    FROM collected GROUP BY ALL
), volumes AS (SELECT download_date, shard, sum(high)::BIGINT AS volume FROM highs GROUP BY ALL)
SELECT download_date, shard, count(DISTINCT symbol) AS symbols,
       count(DISTINCT (symbol, download_ts)) AS pulls, count(*) AS row_count, volume
FROM collected JOIN volumes USING (download_date, shard) GROUP BY ALL
