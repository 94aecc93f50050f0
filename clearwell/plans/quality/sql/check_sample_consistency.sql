WITH counts AS (
    SELECT
        code_prelevement,
        count(DISTINCT COLUMNS('^(date_prelevement|code_commune|conformite_.*)$'))
    FROM raw_results
    WHERE code_prelevement IS NOT NULL
    GROUP BY code_prelevement
)
SELECT *
FROM counts UNPIVOT (n_values FOR column_name IN (COLUMNS(* EXCLUDE (code_prelevement))))
WHERE n_values > 1
