SELECT
    reference_analyse,
    count(*) - 1 AS n_duplicates,
    count(DISTINCT whole_row) AS n_versions,
    count(DISTINCT [code_commune, code_parametre]) AS n_scopes
FROM raw_results AS whole_row
GROUP BY reference_analyse
HAVING count(*) > 1
