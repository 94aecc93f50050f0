SELECT
    reference_analyse,
    coalesce(isnan(resultat_numerique), true) AS is_missing,
    coalesce(isinf(resultat_numerique), false) AS is_infinite
FROM raw_results
