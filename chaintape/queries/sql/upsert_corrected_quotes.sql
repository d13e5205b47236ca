-- with: feed
SELECT symbol, contract_name, download_ts, quote_id, landed_ts, cum_volume, last_price, bid, ask,
       count(*) OVER reading AS versions
FROM feed WINDOW reading AS (PARTITION BY symbol, contract_name, download_ts)
QUALIFY row_number() OVER (reading ORDER BY landed_ts DESC, quote_id DESC) = 1
