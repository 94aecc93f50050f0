SELECT DISTINCT
    delivery_id, received_at, reference_analyse, code_commune, code_parametre, date_prelevement,
    resultat_alphanumerique
FROM ({{delivered_rows}})
