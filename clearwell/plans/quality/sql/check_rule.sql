WITH breaches AS (
    SELECT
        count(*) FILTER (resultat_numerique < 0) AS measure_not_negative,
        count(*) FILTER (NOT starts_with(code_commune, code_departement)) AS commune_in_department,
        count(*) FILTER (resultat_alphanumerique LIKE '<%' AND resultat_numerique <> 0)
            AS undetected_is_zero,
        count(resultat_numerique) FILTER (code_type_parametre = 'O') AS qualitative_has_no_measure
    FROM ({{finite_rows}})
)
SELECT check_name, observed, 0::BIGINT AS expected, observed = 0 AS passed
FROM breaches UNPIVOT (observed FOR check_name IN (COLUMNS(*)))
