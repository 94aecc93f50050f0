-- The rows of a relation named documents, each with the reason why its doc cannot be loaded.
WITH distinct_objects AS (
    SELECT DISTINCT doc FROM documents WHERE json_type(doc) = 'OBJECT'
),
entries AS (
    SELECT doc, unnest(json_extract(doc, '$.reseaux[*]')) AS entry FROM distinct_objects
),
members AS (
    SELECT doc, json_type(m.value) AS found, allowed
    FROM (distinct_objects JOIN LATERAL json_each(doc) AS m ON true)
    LEFT JOIN ({{result_fields}}) ON field = m.key
    UNION ALL
    SELECT doc, coalesce(json_type(entry), 'NULL'), ['NULL', 'OBJECT'] FROM entries
    UNION ALL
    SELECT doc, json_type(m.value), if(m.key IN ('code', 'nom', 'debit'), ['NULL', 'VARCHAR'], NULL)
    FROM entries, json_each(entry) AS m
    WHERE json_type(entry) = 'OBJECT'
),
faults AS (
    SELECT
        doc,
        bool_or(allowed IS NULL) AS has_unknown,
        bool_or(NOT list_contains(allowed, found)) AS has_wrong_type
    FROM members
    GROUP BY doc
)
SELECT
    documents.*,
    json_extract_string(doc, '$.date_prelevement') AS date_text,
    {{iso_instant}} AS sampled_at,
    CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN has_unknown THEN 'unknown_field'
        WHEN has_wrong_type THEN 'wrong_type'
        WHEN date_text <> '' AND sampled_at IS NULL THEN 'bad_date'
    END AS reason
FROM documents
LEFT JOIN faults USING (doc)
