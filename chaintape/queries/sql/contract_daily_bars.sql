SELECT download_date, symbol, contract_name,
       first(last_price ORDER BY download_ts, row_id) AS open_price,
       max(last_price) AS high_price, min(last_price) AS low_price,
       last(last_price ORDER BY download_ts, row_id) AS close_price,
       sum(volume)::BIGINT AS volume, sum(last_price::DOUBLE * volume) / sum(volume) AS weighted_price
FROM option_snapshots WHERE volume > 0 AND last_price IS NOT NULL GROUP BY ALL
