-- with: sided
WITH days AS (
    SELECT download_date, symbol,
           coalesce(sum(volume) FILTER (volume > 0 AND side = 'C'), 0)::BIGINT AS call_volume,
           coalesce(sum(volume) FILTER (volume > 0 AND side = 'P'), 0)::BIGINT AS put_volume,
           coalesce(sum(volume) FILTER (volume > 0 AND side IS NULL), 0)::BIGINT AS other_volume
    FROM sided GROUP BY ALL
)
SELECT *, put_volume / nullif(call_volume, 0) AS ratio,
       sum(put_volume) OVER recent / nullif(sum(call_volume) OVER recent, 0) AS ratio_5d
FROM days WINDOW recent AS (PARTITION BY symbol ORDER BY download_date ROWS 4 PRECEDING)
