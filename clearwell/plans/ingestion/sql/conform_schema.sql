WITH dated AS (
    SELECT *, date_prelevement AS date_text, {{iso_instant}} AS sampled_at FROM narrow_results
)
SELECT * EXCLUDE (reseaux) FROM ({{stored_rows}}) WHERE false
UNION ALL BY NAME
SELECT
    reference_analyse, code_commune, code_parametre, resultat_numerique, code_unite,
    sampled_at AS date_prelevement,
    coalesce(array_to_string([concat(r.code, '|', r.nom, '|') FOR r IN reseaux], ';'), '')
        AS reseaux_text
FROM dated
WHERE sampled_at IS NOT NULL OR coalesce(date_text, '') = ''
