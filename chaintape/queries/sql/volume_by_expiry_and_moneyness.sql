-- with: sided
WITH classed AS (
    SELECT *, CASE WHEN expiration_date - download_date BETWEEN 0 AND 7 THEN '0-7'
                   WHEN expiration_date - download_date BETWEEN 8 AND 30 THEN '8-30'
                   WHEN expiration_date - download_date >= 31 THEN '31+' ELSE 'unknown' END AS band,
           CASE sign(underlying_price - strike) * CASE side WHEN 'C' THEN 1 WHEN 'P' THEN -1 END
                WHEN 1 THEN 'in' WHEN 0 THEN 'at' WHEN -1 THEN 'out' ELSE 'unknown' END AS money
    FROM sided WHERE volume > 0
)
SELECT download_date, coalesce(band, 'all') AS expiry_band, coalesce(money, 'all') AS moneyness,
       sum(volume)::BIGINT AS volume, count(DISTINCT (symbol, contract_name)) AS contracts
FROM classed GROUP BY download_date, CUBE (band, money)
