WITH gaps AS (
    SELECT reference_analyse, code_commune, code_parametre, code_unite, date_prelevement
    FROM ({{stored_rows}})
    WHERE coalesce(isnan(resultat_numerique), true)
        AND COLUMNS('^(code_commune|code_parametre|code_unite|date_prelevement)$') IS NOT NULL
),
known AS (
    SELECT
        code_commune, code_parametre, code_unite,
        date_prelevement AS filled_from,
        max(resultat_numerique) AS filled_value
    FROM ({{readings}})
    GROUP BY ALL
)
SELECT gaps.*, filled_from, filled_value
FROM gaps
ASOF LEFT JOIN known
    ON gaps.code_commune = known.code_commune
    AND gaps.code_parametre = known.code_parametre
    AND gaps.code_unite = known.code_unite
    AND gaps.date_prelevement > filled_from
