SELECT
    count(*) AS nombre_lignes,
    count(DISTINCT reference_analyse) AS nombre_analyses_uniques,
    {{date_span}}
FROM ({{stored_rows}})
