-- with: feed
SELECT quote_id, symbol, contract_name, download_ts,
       greatest(0, cum_volume - greatest(0, max(cum_volume) OVER arrived)) AS old_volume,
       greatest(0, cum_volume - greatest(0, max(cum_volume) OVER pulled)) AS new_volume
FROM feed
WINDOW arrived AS (PARTITION BY download_date, symbol, contract_name
                   ORDER BY landed_ts, download_ts, cum_volume DESC NULLS LAST, quote_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       pulled AS (PARTITION BY download_date, symbol, contract_name
                  ORDER BY download_ts, cum_volume DESC NULLS LAST, quote_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY old_volume <> new_volume
