-- with: feed, stored_sums
SELECT quote_id, download_date, symbol, contract_name, download_ts,
       greatest(0, cum_volume - greatest(0, volume_sum, max(cum_volume) OVER earlier)) AS volume
FROM feed LEFT JOIN stored_sums USING (download_date, symbol, contract_name)
WINDOW earlier AS (PARTITION BY download_date, symbol, contract_name
                   ORDER BY download_ts, cum_volume DESC NULLS LAST, quote_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
