SELECT list_date, symbol, min(entry_id) AS entry_id FROM symbol_lists
WHERE symbol IS NOT NULL AND list_date = (SELECT max(list_date) FROM symbol_lists) GROUP BY ALL
