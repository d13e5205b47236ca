-- with: feed
WITH falls AS (
    SELECT *, max(cum_volume) OVER (PARTITION BY download_date, symbol, contract_name ORDER BY download_ts
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS high_volume
    FROM feed QUALIFY cum_volume < high_volume
)
SELECT quote_id, symbol, contract_name, download_ts, cum_volume, high_volume,
       high_volume - cum_volume AS shortfall,
       (SELECT min(later.download_ts) FROM feed later
        WHERE later.download_date = falls.download_date AND later.symbol = falls.symbol
          AND later.contract_name = falls.contract_name AND later.download_ts > falls.download_ts
          AND later.cum_volume >= falls.high_volume) AS recovered_ts
FROM falls
