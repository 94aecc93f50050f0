WITH objects AS ({{wire_objects}}),
levels AS (
    SELECT '' AS prefix, doc FROM objects
    UNION ALL
    SELECT 'reseaux.', unnest(json_extract(doc, '$.reseaux[*]')) FROM objects
)
SELECT prefix || key AS field, {{json_kind}} AS kind, count(*) AS n_values
FROM levels, json_each(doc)
WHERE json_type(doc) = 'OBJECT'
GROUP BY field, kind
