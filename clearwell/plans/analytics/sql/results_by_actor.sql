WITH counted AS (
    SELECT DISTINCT
        unnest(['uge', 'distributeur', 'moa']) AS role,
        trim(unnest([nom_uge, nom_distributeur, nom_moa]), ' ') AS actor,
        code_parametre, code_unite, reference_analyse, date_prelevement, resultat_numerique
    FROM raw_results
    WHERE isfinite(resultat_numerique) AND code_parametre IS NOT NULL AND code_unite IS NOT NULL
)
SELECT role, actor, code_parametre, code_unite, {{value_range}}
FROM counted
WHERE actor <> ''
GROUP BY ALL
