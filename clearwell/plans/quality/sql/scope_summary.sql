SELECT
    code_commune,
    code_parametre,
    count(*) AS n_rows,
    count(DISTINCT reference_analyse) AS n_analyses,
    count(*) - count(DISTINCT [reference_analyse]) AS n_duplicates,
    count(*) - count(date_prelevement) AS n_null_dates,
    {{date_span}},
    n_duplicates = 0 AS unique_ok,
    n_null_dates = 0 AS dates_ok
FROM ({{stored_rows}})
GROUP BY code_commune, code_parametre
