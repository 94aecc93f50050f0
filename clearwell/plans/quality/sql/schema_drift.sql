WITH objects AS ({{wire_objects}}),
fields AS ({{result_fields}}),
members AS (
    SELECT batch_id, key AS field, json_type(value) AS found FROM objects, json_each(doc)
),
expected AS (
    SELECT batch_id, unnest((SELECT list(field) FROM fields)) AS field FROM objects
),
drifts AS (
    SELECT batch_id, field, if(allowed IS NULL, 'unknown', 'retyped') AS drift
    FROM members
    LEFT JOIN fields USING (field)
    WHERE allowed IS NULL OR NOT list_contains(allowed, found)
    UNION ALL
    SELECT batch_id, field, 'vanished' FROM expected ANTI JOIN members USING (batch_id, field)
)
SELECT
    batch_id, field, drift, make_timestamp(epoch_us(landed_at)) AS landed_at, count(*) AS n_records
FROM drifts
JOIN record_batches USING (batch_id)
GROUP BY ALL
