SELECT row_id, symbol, contract_name, download_ts, volume,
       first_value(row_id) OVER (PARTITION BY symbol, contract_name, download_ts
                                 ORDER BY volume DESC NULLS LAST, row_id) AS kept_row_id
FROM option_snapshots QUALIFY row_id <> kept_row_id
