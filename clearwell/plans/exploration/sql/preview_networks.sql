SELECT
    (row_number() OVER (
        ORDER BY
            reference_analyse NULLS LAST, code_commune NULLS LAST, date_prelevement NULLS LAST,
            code_reseau NULLS LAST, nom_reseau NULLS LAST, debit_reseau NULLS LAST
    ))::INTEGER AS position,
    *
FROM ({{unnest_networks}})
QUALIFY position <= 20
