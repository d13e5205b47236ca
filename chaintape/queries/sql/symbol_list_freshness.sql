-- with: in_force
SELECT download_date, list_date AS last_list_date,
       coalesce(list_date = download_date, false) AS is_fresh,
       (download_date - list_date)::INT AS age_days, count(DISTINCT symbol) AS symbols
FROM in_force LEFT JOIN symbol_lists USING (list_date) GROUP BY ALL
