SELECT download_date, symbol, contract_name, sum(volume)::BIGINT AS volume_sum
FROM option_snapshots GROUP BY ALL
