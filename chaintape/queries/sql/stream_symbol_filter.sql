-- with: feed, in_force
SELECT quote_id, symbol, contract_name, download_ts, cum_volume, list_date
FROM feed JOIN in_force USING (download_date) SEMI JOIN symbol_lists USING (list_date, symbol)
