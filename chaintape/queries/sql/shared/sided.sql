SELECT *, nullif(regexp_extract(contract_name, '\d{6}([CP])\d{8}$', 1), '') AS side
FROM option_snapshots
