WITH held AS (SELECT DISTINCT symbol, list_date FROM symbol_lists WHERE symbol IS NOT NULL),
ends AS (
    SELECT *, (SELECT min(l.list_date) FROM symbol_lists l
               WHERE l.list_date > h.list_date
                 AND l.list_date NOT IN (SELECT list_date FROM held WHERE symbol = h.symbol)) AS valid_to
    FROM held h
)
SELECT symbol, min(list_date) AS valid_from, valid_to, count(*) AS list_count FROM ends GROUP BY ALL
