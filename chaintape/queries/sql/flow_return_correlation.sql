-- with: sided
WITH days AS (
    SELECT download_date, symbol, dense_rank() OVER (ORDER BY download_date) AS day_no,
           sum(if(side = 'C', volume, -volume)) FILTER (volume > 0 AND side IS NOT NULL)
           / sum(volume) FILTER (volume > 0 AND side IS NOT NULL) AS imbalance,
           (10000 * last(underlying_price ORDER BY download_ts, row_id) FILTER (underlying_price > 0))::BIGINT AS close
    FROM sided GROUP BY download_date, symbol
), pairs AS (
    SELECT a.download_date, (b.day_no - a.day_no)::INT AS horizon, a.imbalance, b.close / a.close - 1 AS gain
    FROM days a JOIN days b USING (symbol)
    WHERE horizon IN (1, 2, 5) AND a.imbalance IS NOT NULL AND gain IS NOT NULL
)
SELECT download_date, horizon, count(*) AS pairs,
       CASE WHEN count(*) >= 3 AND count(DISTINCT imbalance) > 1 AND count(DISTINCT gain) > 1
            THEN corr(imbalance, gain) END AS correlation
FROM pairs GROUP BY download_date, horizon
