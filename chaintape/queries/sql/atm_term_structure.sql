-- with: sided
WITH closing AS (
    SELECT *, first_value(underlying_price) OVER (expiration ORDER BY download_ts DESC, row_id) AS price
    FROM sided
    WHERE side IS NOT NULL AND implied_volatility > 0 AND strike IS NOT NULL
      AND underlying_price IS NOT NULL AND expiration_date IS NOT NULL
    WINDOW expiration AS (PARTITION BY download_date, symbol, expiration_date)
    QUALIFY download_ts = max(download_ts) OVER expiration
), nearest AS (
    SELECT * FROM closing
    QUALIFY rank() OVER (PARTITION BY download_date, symbol, expiration_date ORDER BY abs(strike - price), strike) = 1
)
SELECT download_date, symbol, expiration_date, download_ts, price AS underlying_price, strike,
       first(implied_volatility ORDER BY row_id) FILTER (side = 'C') AS call_volatility,
       first(implied_volatility ORDER BY row_id) FILTER (side = 'P') AS put_volatility
FROM nearest GROUP BY ALL
