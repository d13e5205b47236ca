-- with: buckets
WITH quoted AS (
    SELECT DISTINCT download_date, symbol, bucket_start,
           download_date + opens AS opens_ts, download_date + closes AS closes_ts
    FROM option_quotes JOIN buckets
      ON download_ts - download_date::TIMESTAMP > opens AND download_ts - download_date::TIMESTAMP <= closes
), rises AS (
    SELECT download_date, symbol, bucket_start, contract_name,
           greatest(0, max(cum_volume) FILTER (download_ts <= closes_ts))
           - greatest(0, max(cum_volume) FILTER (download_ts <= opens_ts)) AS rise
    FROM quoted JOIN option_quotes USING (download_date, symbol) GROUP BY ALL
), totals AS (SELECT download_date, symbol, bucket_start, sum(rise)::BIGINT AS volume FROM rises GROUP BY ALL)
SELECT *, coalesce(sqrt(volume / nullif(max(volume) OVER (PARTITION BY download_date, symbol), 0)), -1) AS score
FROM totals
