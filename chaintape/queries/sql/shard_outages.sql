-- with: in_force, shards
WITH roster AS (
    SELECT * FROM in_force JOIN shards USING (list_date) SEMI JOIN option_snapshots USING (download_date)
), instants AS (
    SELECT download_date, shard, download_ts AS end_ts
    FROM roster JOIN option_snapshots USING (download_date, symbol)
    WHERE download_ts::TIME BETWEEN TIME '09:45:30' AND TIME '16:15:00'
    UNION SELECT download_date, shard, download_date + TIME '09:45:30' FROM roster
    UNION SELECT download_date, shard, download_date + TIME '16:15:00' FROM roster
)
SELECT download_date, shard,
       lag(end_ts) OVER (PARTITION BY download_date, shard ORDER BY end_ts) AS start_ts, end_ts,
       epoch(end_ts - start_ts) AS outage_s, end_ts::TIME <> TIME '16:15:00' AS recovered
FROM instants QUALIFY outage_s > 900
