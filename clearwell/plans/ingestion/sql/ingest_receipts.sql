WITH spoiled AS (
    SELECT DISTINCT response_id, true AS is_spoiled
    FROM ({{judged_elements}})
    WHERE reason IS NOT NULL
)
SELECT
    extract_id,
    CASE
        WHEN count(fault) > 0 THEN max(fault)
        WHEN sum(n_records) = 0 THEN 'empty'
        WHEN bool_or(is_spoiled) THEN 'bad_record'
        ELSE 'ok'
    END AS outcome,
    count(*) FILTER (fault IS NULL) AS n_pages,
    coalesce(sum(n_records) FILTER (fault IS NULL), 0)::BIGINT AS n_fetched
FROM ({{requested_urls}})
LEFT JOIN spoiled USING (response_id)
GROUP BY extract_id
