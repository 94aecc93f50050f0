SELECT DISTINCT ON (code_commune, code_parametre, code_unite, date_prelevement)
    code_commune, code_parametre, code_unite, date_prelevement,
    count(*) OVER span AS n_readings,
    avg(resultat_numerique) OVER span AS value_mean,
    max(resultat_numerique) OVER span AS value_max
FROM ({{readings}})
WINDOW span AS (
    PARTITION BY code_commune, code_parametre, code_unite
    ORDER BY date_prelevement
    RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND CURRENT ROW
)
