WITH deliveries AS (
    SELECT DISTINCT reference_analyse, delivery_id, received_at, resultat_alphanumerique
    FROM ({{delivered_rows}})
    WHERE reference_analyse IS NOT NULL
),
marked AS (
    SELECT
        *, lag([resultat_alphanumerique]) OVER w IS DISTINCT FROM [resultat_alphanumerique] AS opens
    FROM deliveries
    WINDOW w AS (PARTITION BY reference_analyse ORDER BY received_at, delivery_id)
),
numbered AS (
    SELECT *, (sum(opens::INTEGER) OVER w)::INTEGER AS version
    FROM marked
    WINDOW w AS (PARTITION BY reference_analyse ORDER BY received_at, delivery_id)
)
SELECT
    reference_analyse,
    version,
    resultat_alphanumerique,
    max(delivery_id) FILTER (opens) AS delivery_id,
    min(received_at) AS valid_from,
    lead(min(received_at)) OVER (PARTITION BY reference_analyse ORDER BY version) AS valid_to,
    count(*) AS n_deliveries
FROM numbered
GROUP BY reference_analyse, version, resultat_alphanumerique
