WITH extracts AS (
    SELECT
        1 AS batch_no,
        * EXCLUDE (reseaux) REPLACE ({{iso_instant}} AS date_prelevement),
        len(reseaux) AS n_entries
    FROM (SELECT *, date_prelevement AS date_text FROM narrow_results)
    UNION ALL BY NAME
    SELECT 2 AS batch_no, *, len(reseaux) AS n_entries FROM ({{stored_rows}})
    UNION ALL BY NAME
    SELECT 3 AS batch_no, *, len(reseaux) AS n_entries FROM ({{delivered_rows}})
)
SELECT
    batch_no, delivery_id, reference_analyse, code_prelevement, code_commune, code_parametre,
    date_prelevement, resultat_numerique, code_unite, coalesce(n_entries, 0) AS n_reseaux
FROM extracts
