-- with: sided
SELECT download_date, symbol, count(*) AS row_count, count(*) - count(side) AS bad_names,
       count(side) FILTER (option_type IS DISTINCT FROM if(side = 'C', 'Call', 'Put')) AS wrong_types,
       count(side) FILTER (strike IS DISTINCT FROM try_cast(right(contract_name, 8) AS INT) * 0.001) AS wrong_strikes,
       count(side) FILTER (strftime(expiration_date, '%y%m%d')
                           IS DISTINCT FROM left(right(contract_name, 15), 6)) AS wrong_expirations
FROM sided GROUP BY ALL
