WITH firsts AS (
    SELECT list_date, symbol, min(entry_id) AS entry_id
    FROM symbol_lists WHERE symbol IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY list_date ORDER BY entry_id) - 1 AS list_pos,
           count(*) OVER (PARTITION BY list_date) AS n
    FROM firsts
)
SELECT list_date, symbol, list_pos,
       CASE WHEN list_pos = 0 THEN 0 ELSE (list_pos * ((n + 14) // 15) - 1) // (n - 1) END AS shard,
       list_date = (SELECT max(list_date) FROM symbol_lists) AS is_latest
FROM placed
