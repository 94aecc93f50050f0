SELECT
    batch_id,
    coalesce(n_rows = expected_rows, false) AS rows_ok,
    n_columns = 32 AS columns_ok,
    n_duplicates = 0 AS unique_ok,
    n_missing,
    commune_ok,
    parametre_ok,
    n_not_numeric = 0 AS numeric_ok,
    n_undated = 0 AS dates_ok,
    n_not_listed = 0 AS reseaux_ok
FROM ({{batch_figures}})
