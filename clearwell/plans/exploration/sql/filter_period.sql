SELECT
    reference_analyse, code_commune, code_parametre, date_prelevement, resultat_numerique,
    code_unite
FROM ({{stored_rows}})
WHERE year(date_prelevement) = 2024
