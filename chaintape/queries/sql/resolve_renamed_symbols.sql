-- with: targets
WITH latest AS (
    SELECT * FROM targets
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY lookup_ts DESC, lookup_id DESC) = 1
)
SELECT DISTINCT symbol, lookup_id IS NOT NULL AS looked_up, if(looked_up, target, symbol) AS source_symbol
FROM symbol_lists LEFT JOIN latest USING (symbol) WHERE symbol IS NOT NULL
