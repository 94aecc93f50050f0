WITH results AS ({{stored_rows}})
SELECT
    code_commune, code_parametre, date_prelevement, resultat_numerique, reference_analyse,
    code_unite,
    ((SELECT max(date_prelevement) FROM results)::DATE - date_prelevement::DATE)::INTEGER
        AS age_days
FROM results
WHERE isfinite(resultat_numerique) AND code_commune IS NOT NULL AND code_parametre IS NOT NULL
    AND date_prelevement IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY code_commune, code_parametre
    ORDER BY
        date_prelevement DESC, resultat_numerique DESC, reference_analyse DESC NULLS LAST,
        code_unite DESC NULLS LAST
) = 1
