WITH peaks AS (
    SELECT
        code_parametre, code_unite, year(date_prelevement)::INTEGER AS annee, code_commune,
        max(resultat_numerique) AS value_max,
        first(date_prelevement ORDER BY resultat_numerique DESC, date_prelevement) AS peak_at
    FROM ({{readings}})
    GROUP BY ALL
)
SELECT
    code_parametre, code_unite, annee,
    (row_number() OVER (
        PARTITION BY code_parametre, code_unite, annee ORDER BY value_max DESC, code_commune
    ))::INTEGER AS position,
    code_commune, value_max, peak_at
FROM peaks
QUALIFY position <= 10
