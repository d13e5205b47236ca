SELECT row_id, download_date, symbol, contract_name, download_ts, expiration_date, option_type,
       strike, last_price, volume, underlying_price, source_time
FROM option_snapshots
WHERE download_date = (SELECT max(download_date) FROM option_snapshots)
  AND symbol IN (SELECT symbol FROM symbol_lists QUALIFY list_date = max(list_date) OVER ())
