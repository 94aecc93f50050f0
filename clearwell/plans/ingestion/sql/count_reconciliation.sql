WITH kept AS (
    SELECT * FROM ({{opened_pages}}) WHERE is_last_attempt AND has_data
),
received AS (
    SELECT
        extract_id,
        count(*) AS n_elements,
        count(DISTINCT json_extract_string(doc, '$.reference_analyse'))
            FILTER (json_type(doc, '$.reference_analyse') = 'VARCHAR') AS n_references
    FROM ({{page_elements}})
    WHERE is_last_attempt
    GROUP BY extract_id
)
SELECT
    runs.extract_id,
    if(
        json_type(page, '$.count') IN ('BIGINT', 'UBIGINT'),
        try_cast(page ->> 'count' AS BIGINT),
        NULL
    ) AS n_announced,
    coalesce(n_elements, 0) AS n_received,
    coalesce(n_references, 0) AS n_distinct,
    CASE
        WHEN n_announced IS NULL THEN 'unknown'
        WHEN n_received < n_announced THEN 'short'
        WHEN n_received = n_announced THEN 'match'
        ELSE 'surplus'
    END AS verdict
FROM extract_runs AS runs
LEFT JOIN kept ON kept.extract_id = runs.extract_id AND url = first_url
LEFT JOIN received ON received.extract_id = runs.extract_id
