-- The records of each scope's latest successful extract, with the scope that was requested.
WITH chosen AS (
    SELECT extract_id, code_commune AS requested_commune, code_parametre AS requested_parameter
    FROM extract_runs
    JOIN ({{ingest_receipts}}) USING (extract_id)
    WHERE outcome = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY code_commune, code_parametre ORDER BY started_at DESC, extract_id DESC
    ) = 1
)
SELECT requested_commune, requested_parameter, doc, sampled_at
FROM chosen
JOIN ({{paged_scan}}) USING (extract_id)
JOIN ({{judged_elements}}) USING (response_id)
