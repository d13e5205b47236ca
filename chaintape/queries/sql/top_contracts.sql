WITH volumes AS (
    SELECT download_date, symbol, contract_name, sum(volume)::BIGINT AS volume
    FROM option_snapshots WHERE volume > 0 GROUP BY ALL
)
SELECT download_date, (row_number() OVER (day ORDER BY volume DESC, symbol, contract_name))::INT AS rank_no,
       symbol, contract_name, volume, volume / sum(volume) OVER day AS day_share
FROM volumes WINDOW day AS (PARTITION BY download_date) QUALIFY rank_no <= 100
