SELECT symbol, contract_name, sum(volume)::BIGINT AS estimated_volume,
       (sum(sum(volume)) OVER (PARTITION BY symbol))::BIGINT AS symbol_volume
FROM option_snapshots WHERE volume > 0 GROUP BY symbol, contract_name
QUALIFY 10 * estimated_volume >= symbol_volume
