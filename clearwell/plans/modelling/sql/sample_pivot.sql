SELECT
    code_prelevement,
    min(date_prelevement) AS sampled_at,
    min(code_commune) AS code_commune,
    max(resultat_numerique) FILTER (code_parametre = '1340') AS p_1340,
    max(resultat_numerique) FILTER (code_parametre = '7101') AS p_7101,
    max(resultat_numerique) FILTER (code_parametre = '7102') AS p_7102,
    max(resultat_numerique) FILTER (code_parametre = '7103') AS p_7103,
    max(resultat_numerique) FILTER (code_parametre = '7104') AS p_7104,
    max(resultat_numerique) FILTER (code_parametre = '7105') AS p_7105
FROM ({{finite_rows}})
WHERE code_prelevement IS NOT NULL
GROUP BY code_prelevement
