SELECT row_id, quote_id, landed_ts, symbol, contract_name, download_ts, last_price, volume,
       cum_volume, open_interest
FROM (SELECT * FROM option_snapshots UNION ALL BY NAME SELECT * FROM option_quotes)
