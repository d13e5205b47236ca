-- with: targets
WITH RECURSIVE links AS (
    SELECT symbol AS source, target FROM targets WHERE target IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY lookup_ts DESC, lookup_id DESC) = 1
        AND target <> symbol
), walks AS (
    SELECT DISTINCT symbol, symbol AS reached, []::VARCHAR[] AS passed FROM symbol_lookups
    UNION ALL
    SELECT symbol, target, list_append(passed, reached) FROM walks JOIN links ON source = reached
    WHERE NOT list_contains(passed, reached)
), ends AS (
    SELECT *, list_contains(passed, reached) AS is_circular FROM walks
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY len(passed) DESC) = 1
)
SELECT symbol, if(is_circular, NULL, reached) AS current_symbol,
       if(is_circular, NULL, len(passed)) AS hops, is_circular
FROM ends
