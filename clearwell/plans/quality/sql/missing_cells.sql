-- One row per parameter and column of the raw table.
WITH counts AS (
    SELECT code_parametre AS parameter, count(*) AS n_rows, count(*) - count(COLUMNS(*))
    FROM (
        SELECT * REPLACE (nullif(resultat_numerique, 'NaN'::DOUBLE) AS resultat_numerique)
        FROM raw_results
    )
    GROUP BY parameter
)
SELECT *
FROM counts UNPIVOT (n_missing FOR column_name IN (COLUMNS(* EXCLUDE (parameter, n_rows))))
