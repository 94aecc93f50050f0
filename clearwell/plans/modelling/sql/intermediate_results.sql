SELECT
    reference_analyse, date_prelevement, resultat_numerique, resultat_alphanumerique,
    code_prelevement, code_commune, code_parametre, code_unite, n_copies
FROM ({{preferred_rows}})
