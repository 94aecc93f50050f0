WITH first_deliveries AS (
    SELECT code_parametre, (received_at::DATE - date_prelevement::DATE)::INTEGER AS delay
    FROM ({{delivered_rows}})
    ANTI JOIN raw_results USING (reference_analyse)
    WHERE reference_analyse IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reference_analyse ORDER BY received_at, delivery_id) = 1
),
sorted AS (
    SELECT code_parametre, count(*) AS n, list(delay ORDER BY delay) AS delays
    FROM first_deliveries
    WHERE code_parametre IS NOT NULL AND delay IS NOT NULL
    GROUP BY code_parametre
)
SELECT
    code_parametre,
    n AS n_analyses,
    delays[(n + 1) // 2] AS median_days,
    delays[(19 * n + 19) // 20] AS p95_days,
    delays[n] AS max_days
FROM sorted
