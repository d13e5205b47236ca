-- with: feed
SELECT quote_id, symbol, contract_name, download_ts,
       CASE WHEN landed_ts > download_ts + INTERVAL 60 MINUTE THEN 'late'
            WHEN row_number() OVER (PARTITION BY symbol, contract_name, download_ts
                                    ORDER BY landed_ts, cum_volume DESC NULLS LAST, quote_id) = 1 THEN 'accepted'
            ELSE 'repeat' END AS route
FROM feed
