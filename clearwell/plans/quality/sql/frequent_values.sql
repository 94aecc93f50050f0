SELECT column_name, value, count(*) AS approx_rows
FROM raw_results UNPIVOT (
    value FOR column_name IN (
        code_commune, code_parametre, code_prelevement, reference_analyse, nom_distributeur
    )
)
GROUP BY column_name, value
QUALIFY count(*) * 100 >= sum(count(*)) OVER (PARTITION BY column_name)
