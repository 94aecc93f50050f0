SELECT
    count(*) AS n_rows,
    (SELECT count(*) FROM ({{result_fields}})) AS n_columns,
    count(*) - count(DISTINCT [reference_analyse]) AS n_duplicates,
    (SELECT max(n_missing_total) FROM ({{null_counts}})) AS n_missing,
    count(DISTINCT code_commune) AS n_communes,
    count(DISTINCT code_parametre) AS n_parametres,
    count(*) - count(date_prelevement) AS n_null_dates,
    {{date_span}},
    count(*) = count(reseaux) AS structure_ok
FROM ({{stored_rows}})
