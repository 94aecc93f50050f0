SELECT DISTINCT
    reference_analyse, code_commune, code_parametre, code_unite, date_prelevement,
    resultat_numerique
FROM ({{stored_rows}})
WHERE {{is_reading}}
