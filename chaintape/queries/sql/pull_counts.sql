SELECT download_date, symbol, count(DISTINCT download_ts) AS pulls FROM option_snapshots GROUP BY ALL
