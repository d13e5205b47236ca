SELECT row_id, symbol, contract_name, download_ts, volume FROM option_snapshots
WHERE isodow(download_ts) <= 5
  AND download_ts::TIME > TIME '09:45:30' AND download_ts::TIME < TIME '16:15:00'
