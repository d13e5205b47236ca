SELECT *, CASE WHEN contains(result_url, 'quote')
               THEN nullif(regexp_extract(result_url, '[?&]p=([^&#]*)', 1), '') END AS target
FROM symbol_lookups
