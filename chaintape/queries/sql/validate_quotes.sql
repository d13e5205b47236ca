-- with: feed
SELECT quote_id, symbol, contract_name, download_ts, list_filter([
           if(regexp_matches(contract_name, '\d{6}[CP]\d{8}$'), NULL, 'bad_name'),
           if(strike > 0, NULL, 'bad_strike'),
           if(bid > ask, 'crossed', NULL),
           if(cum_volume < 0, 'negative_volume', NULL),
           if(expiration_date IS NULL, 'no_expiration', NULL),
           if(underlying_price > 0, NULL, 'no_price')
       ], lambda reason: reason IS NOT NULL) AS reasons
FROM feed WHERE len(reasons) > 0
