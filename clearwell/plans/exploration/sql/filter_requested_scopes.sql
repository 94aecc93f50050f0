SELECT
    reference_analyse, code_commune, code_parametre, date_prelevement, resultat_numerique,
    code_unite
FROM ({{stored_rows}})
SEMI JOIN extract_runs USING (code_commune, code_parametre)
