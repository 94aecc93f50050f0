SELECT
    reference_analyse, code_commune, code_parametre, resultat_numerique,
    isinf(resultat_numerique) AS is_infinite
FROM raw_results
WHERE NOT isnan(resultat_numerique)
