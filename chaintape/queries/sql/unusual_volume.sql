-- with: pulls
WITH days AS (SELECT download_date, symbol, sum(traded)::BIGINT AS volume FROM pulls GROUP BY ALL)
SELECT *, CASE WHEN count(*) OVER recent >= 3 THEN avg(volume) OVER recent END AS baseline,
       volume / nullif(baseline, 0) AS volume_ratio,
       coalesce(baseline > 0 AND volume * count(*) OVER recent >= 3 * sum(volume) OVER recent, false) AS is_unusual
FROM days WINDOW recent AS (PARTITION BY symbol ORDER BY download_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
