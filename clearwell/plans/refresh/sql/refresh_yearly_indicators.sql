WITH merged_readings AS (
    SELECT DISTINCT
        reference_analyse, code_commune, code_parametre, code_unite, date_prelevement,
        resultat_numerique
    FROM ({{merged_rows}})
    WHERE {{is_reading}}
)
SELECT
    code_commune, code_parametre, code_unite,
    year(date_prelevement)::INTEGER AS annee,
    count(*) AS n_readings,
    avg(resultat_numerique) AS value_mean,
    max(resultat_numerique) AS value_max
FROM merged_readings
GROUP BY ALL
