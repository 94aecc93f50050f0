WITH newest AS (
    SELECT batch_id, code_commune, code_parametre
    FROM record_batches
    QUALIFY row_number() OVER (
        PARTITION BY code_commune, code_parametre ORDER BY landed_at DESC, batch_id DESC
    ) = 1
),
old_side AS (
    SELECT batch_id, reference_analyse, max(resultat_numerique) AS old_value, true AS was_there
    FROM ({{finite_rows}})
    JOIN newest USING (code_commune, code_parametre)
    WHERE reference_analyse IS NOT NULL
    GROUP BY ALL
),
fetched AS (
    SELECT
        batch_id,
        doc ->> 'reference_analyse' AS reference_analyse,
        try_cast(json_extract(doc, '$.resultat_numerique')::VARCHAR AS DOUBLE) AS measure
    FROM ({{wire_objects}})
    WHERE json_type(doc, '$.reference_analyse') = 'VARCHAR'
),
new_side AS (
    SELECT
        batch_id, reference_analyse, max(measure) FILTER (isfinite(measure)) AS new_value,
        true AS is_there
    FROM fetched
    GROUP BY ALL
)
SELECT
    code_commune, code_parametre, reference_analyse, batch_id,
    CASE
        WHEN was_there IS NULL THEN 'added'
        WHEN is_there IS NULL THEN 'removed'
        WHEN old_value IS DISTINCT FROM new_value THEN 'changed'
    END AS change,
    old_value,
    new_value
FROM old_side
FULL JOIN new_side USING (batch_id, reference_analyse)
JOIN newest USING (batch_id)
WHERE change IS NOT NULL
