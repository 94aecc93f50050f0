-- A condition on a result row.
isfinite(resultat_numerique)
AND code_commune IS NOT NULL
AND code_parametre IS NOT NULL
AND code_unite IS NOT NULL
AND date_prelevement IS NOT NULL
