SELECT
    reference_analyse, code_commune, code_parametre, date_prelevement, resultat_alphanumerique,
    resultat_numerique, origin, delivery_id
FROM ({{merged_rows}})
