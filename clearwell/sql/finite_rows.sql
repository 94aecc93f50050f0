-- The raw table with its NaN and infinite measures made null.
SELECT * REPLACE (if(isfinite(resultat_numerique), resultat_numerique, NULL) AS resultat_numerique)
FROM ({{stored_rows}})
