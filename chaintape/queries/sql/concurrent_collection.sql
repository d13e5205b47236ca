-- with: collected, shards, stored_sums
WITH sizes AS (SELECT list_date, count(*) AS n FROM shards GROUP BY ALL)
SELECT quote_id, (CASE WHEN list_pos = 0 THEN 0 ELSE (10 * list_pos - 1) // (n - 1) END)::INT AS worker,
       download_date, symbol, contract_name, download_ts,
       greatest(0, cum_volume - greatest(0, volume_sum, max(cum_volume) OVER earlier)) AS volume
FROM (SELECT * FROM collected ANTI JOIN option_snapshots USING (symbol, contract_name, download_ts))
JOIN sizes USING (list_date)
LEFT JOIN stored_sums USING (download_date, symbol, contract_name)
WINDOW earlier AS (PARTITION BY download_date, symbol, contract_name
                   ORDER BY landed_ts, download_ts, cum_volume DESC NULLS LAST, quote_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
