SELECT download_date,
       (SELECT max(list_date) FROM symbol_lists WHERE list_date <= download_date) AS list_date
FROM (SELECT download_date FROM option_snapshots UNION SELECT download_date FROM option_quotes)
