-- with: pulls
WITH tried AS (SELECT *, unnest([15, 30, 60]) AS interval_min FROM pulls),
kept AS (
    SELECT *, download_ts = min(download_ts) OVER (
        PARTITION BY symbol, interval_min, epoch_us(download_ts) // (interval_min::BIGINT * 60000000)) AS is_kept
    FROM tried
), seen AS (
    SELECT *, epoch(min(download_ts) FILTER (is_kept) OVER (
        PARTITION BY download_date, symbol, interval_min ORDER BY download_ts
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) - download_ts) AS delay_s
    FROM kept
)
SELECT symbol, interval_min, count(*) AS pulls, count(*) FILTER (is_kept) AS kept_pulls,
       coalesce(sum(traded) FILTER (delay_s > 0), 0)::BIGINT AS delayed_volume,
       coalesce(sum(traded) FILTER (delay_s IS NULL), 0)::BIGINT AS missed_volume,
       sum(traded * delay_s) / nullif(sum(traded) FILTER (delay_s IS NOT NULL), 0) AS mean_delay_s
FROM seen GROUP BY ALL
