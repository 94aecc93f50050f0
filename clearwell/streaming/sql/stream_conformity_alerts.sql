SELECT
    code_prelevement,
    min(received_at) AS first_received_at,
    min(code_commune) AS code_commune,
    count(*) FILTER (conformite_limites_bact_prelevement = 'N') > 0 AS bact,
    count(*) FILTER (conformite_limites_pc_prelevement = 'N') > 0 AS pc,
    count(DISTINCT delivery_id) AS n_deliveries
FROM ({{delivered_rows}})
WHERE code_prelevement IS NOT NULL
    AND 'N' IN (conformite_limites_bact_prelevement, conformite_limites_pc_prelevement)
GROUP BY code_prelevement
