WITH walked AS ({{paged_scan}}),
announced AS (
    SELECT walked.extract_id, try_cast(page ->> 'count' AS BIGINT) AS expected_rows
    FROM walked
    JOIN ({{opened_pages}}) USING (response_id)
    WHERE page_no = 1 AND json_type(page, '$.count') IN ('BIGINT', 'UBIGINT')
),
record_batches AS (
    SELECT extract_id AS batch_id, code_commune, code_parametre, expected_rows
    FROM extract_runs
    LEFT JOIN announced USING (extract_id)
),
wire_records AS (
    SELECT extract_id AS batch_id, doc::VARCHAR AS payload
    FROM ({{page_elements}})
    SEMI JOIN walked USING (response_id)
)
SELECT * RENAME (batch_id AS extract_id) FROM ({{batch_quality_checks}})
