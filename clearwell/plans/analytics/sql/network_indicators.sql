WITH served AS (
    SELECT DISTINCT
        entry.code AS code_reseau, reference_analyse, code_commune, code_parametre, code_unite,
        date_prelevement, resultat_numerique
    FROM ({{network_entries}})
    WHERE entry.code IS NOT NULL AND {{is_reading}}
)
SELECT
    code_reseau, code_parametre, code_unite,
    year(date_prelevement)::INTEGER AS annee,
    count(*) AS n_readings,
    count(DISTINCT code_commune) AS n_communes,
    avg(resultat_numerique) AS value_mean,
    max(resultat_numerique) AS value_max
FROM served
GROUP BY ALL
