SELECT symbol, contract_name, quote_id, download_ts, bid, ask, last_price, underlying_price,
       greatest(0, max(cum_volume) OVER (PARTITION BY symbol, contract_name, download_date)) AS day_volume
FROM option_quotes
QUALIFY row_number() OVER (PARTITION BY symbol, contract_name
                           ORDER BY download_ts DESC, landed_ts DESC, quote_id DESC) = 1
