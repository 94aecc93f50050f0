SELECT
    batch_id,
    expected_rows,
    count(record_id) AS n_received,
    CASE
        WHEN expected_rows IS NULL THEN 'unknown'
        WHEN n_received < expected_rows THEN 'waiting'
        WHEN n_received = expected_rows THEN 'complete'
        ELSE 'surplus'
    END AS state
FROM record_batches
FULL JOIN wire_records USING (batch_id)
GROUP BY batch_id, expected_rows
