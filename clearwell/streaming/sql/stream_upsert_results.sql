SELECT
    reference_analyse, delivery_id, received_at, code_commune, code_parametre, date_prelevement,
    resultat_alphanumerique, resultat_numerique
FROM ({{last_deliveries}})
