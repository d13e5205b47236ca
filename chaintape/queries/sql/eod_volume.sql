SELECT download_date, symbol, sum(volume)::BIGINT AS volume FROM option_snapshots GROUP BY ALL
