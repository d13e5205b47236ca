-- with: feed
SELECT row_number() OVER (ORDER BY download_ts, symbol, quote_id) - 1 AS row_index,
       contract_name, strike, last_price, bid, ask, price_change, pct_change, cum_volume,
       open_interest, implied_volatility, strftime(expiration_date, '%B %-d, %Y') AS expiration_text,
       download_time, download_date,
       replace(strftime(download_ts, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS download_text,
       source_name, underlying_price, source_time, symbol, source_symbol, option_type
FROM feed
