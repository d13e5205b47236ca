-- with: in_force, shards
WITH pulled AS (
    SELECT download_date, symbol, count(DISTINCT download_ts) AS pulls FROM option_snapshots GROUP BY ALL
), listed AS (
    SELECT * FROM in_force JOIN shards USING (list_date) SEMI JOIN pulled USING (download_date)
), either AS (SELECT * FROM pulled FULL JOIN listed USING (download_date, symbol))
SELECT download_date, symbol,
       CASE WHEN pulls IS NULL THEN 'missing' WHEN shard IS NULL THEN 'unlisted' ELSE 'covered' END AS status,
       coalesce(pulls, 0) AS pulls,
       (SELECT max(p.download_date) FROM pulled p
        WHERE p.symbol = e.symbol AND p.download_date <= e.download_date) AS last_pull_date
FROM either e
