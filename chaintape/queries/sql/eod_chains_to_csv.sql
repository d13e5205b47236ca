SELECT contract_name, strike, last_price, bid, ask, price_change, pct_change, cum_volume,
       open_interest, implied_volatility, expiration_date, download_time, download_date, download_ts,
       source_name, underlying_price, source_time, symbol, source_symbol, option_type
FROM option_quotes
QUALIFY download_ts = max(download_ts) OVER (PARTITION BY download_date, symbol)
    AND row_number() OVER (PARTITION BY symbol, contract_name, download_ts
                           ORDER BY landed_ts DESC, quote_id DESC) = 1
