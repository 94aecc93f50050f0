WITH months AS (
    SELECT
        code_commune, code_parametre, code_unite,
        date_trunc('month', date_prelevement)::DATE AS month_start,
        {{value_range}}
    FROM ({{readings}})
    GROUP BY ALL
),
a_year_on AS (
    SELECT
        code_commune, code_parametre, code_unite,
        (month_start + INTERVAL 1 YEAR)::DATE AS month_start,
        value_mean AS mean_year_before
    FROM months
)
SELECT *
FROM months
LEFT JOIN a_year_on USING (code_commune, code_parametre, code_unite, month_start)
