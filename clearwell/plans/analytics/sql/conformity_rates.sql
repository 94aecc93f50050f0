WITH samples AS (
    SELECT
        min(code_commune) AS commune,
        min(code_departement) AS departement,
        year(min(date_prelevement))::INTEGER AS annee,
        {{limit_verdict}} AS fails
    FROM ({{stored_rows}})
    WHERE code_prelevement IS NOT NULL
    GROUP BY code_prelevement
)
SELECT
    CASE
        WHEN commune IS NOT NULL THEN 'commune'
        WHEN departement IS NOT NULL THEN 'departement'
        ELSE 'total'
    END AS level,
    coalesce(commune, departement, 'all') AS zone,
    annee,
    count(*) AS n_samples,
    count(*) FILTER (fails) AS n_failing,
    count(*) FILTER (NOT fails) AS n_conforming,
    n_conforming / nullif(n_conforming + n_failing, 0) AS conformity_rate
FROM samples
WHERE commune IS NOT NULL AND departement IS NOT NULL AND annee IS NOT NULL
GROUP BY GROUPING SETS ((annee, commune), (annee, departement), (annee))
