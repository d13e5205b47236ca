WITH seen AS (
    SELECT symbol, contract_name, min(download_ts) AS first_seen_ts, max(download_ts) AS last_seen_ts,
           count(row_id) = 0 AS is_new,
           nullif(regexp_extract(contract_name, '\d{6}[CP]\d{8}$'), '') AS terms
    FROM (SELECT * FROM option_snapshots UNION ALL BY NAME SELECT * FROM option_quotes) GROUP BY ALL
)
SELECT symbol, contract_name, left(contract_name, len(contract_name) - len(terms)) AS name_root,
       CASE terms[7] WHEN 'C' THEN 'Call' WHEN 'P' THEN 'Put' END AS option_type,
       (terms[8:15]::BIGINT * 0.001)::DECIMAL(18, 4) AS strike,
       try_strptime('20' || terms[1:6], '%Y%m%d')::DATE AS expiration_date,
       first_seen_ts, last_seen_ts, is_new
FROM seen
