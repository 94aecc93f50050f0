SELECT
    code_parametre,
    code_unite,
    count(*) AS n_rows,
    count(*) FILTER (resultat_numerique IS NULL OR isnan(resultat_numerique)) AS n_missing,
    count(*) FILTER (isinf(resultat_numerique)) AS n_infinite,
    count(*) FILTER (isfinite(resultat_numerique) AND resultat_numerique < 0) AS n_negative,
    min(resultat_numerique) FILTER (isfinite(resultat_numerique)) AS value_min,
    max(resultat_numerique) FILTER (isfinite(resultat_numerique)) AS value_max
FROM raw_results
GROUP BY code_parametre, code_unite
