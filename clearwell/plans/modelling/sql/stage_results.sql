SELECT
    nullif(trim(COLUMNS(* EXCLUDE (resultat_numerique, date_prelevement, reseaux)), ' '), ''),
    resultat_numerique,
    date_prelevement,
    date_prelevement::DATE AS jour_prelevement,
    coalesce(len(reseaux), 0) AS n_reseaux
FROM ({{finite_rows}})
