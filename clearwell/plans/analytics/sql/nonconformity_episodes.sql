WITH instants AS (
    SELECT code_commune, date_prelevement, {{limit_verdict}} AS fails
    FROM ({{stored_rows}})
    WHERE code_commune IS NOT NULL AND date_prelevement IS NOT NULL
    GROUP BY code_commune, date_prelevement
),
ended AS (
    SELECT
        *,
        min(date_prelevement) FILTER (NOT fails)
            OVER (PARTITION BY code_commune ORDER BY date_prelevement DESC) AS cleared_at
    FROM instants
)
SELECT
    code_commune,
    min(date_prelevement) AS started_at,
    max(date_prelevement) AS last_bad_at,
    cleared_at,
    count(*) AS n_instants
FROM ended
WHERE fails
GROUP BY code_commune, cleared_at
