SELECT
    batch_id, n_rows, n_columns, n_duplicates, n_missing,
    coalesce(array_to_string(list_sort(commune_list), ','), '') AS communes,
    coalesce(array_to_string(list_sort(parametre_list), ','), '') AS parametres,
    date_min,
    date_max,
    n_not_listed = 0 AS structure_ok
FROM ({{batch_figures}})
