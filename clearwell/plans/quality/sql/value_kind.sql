WITH cells AS (
    SELECT
        record_id,
        unnest(['resultat_numerique', 'date_prelevement', 'reseaux']) AS field,
        doc
    FROM ({{wire_objects}})
),
kinds AS (
    SELECT record_id, field, json_extract(doc, field) AS value, {{json_kind}} AS kind FROM cells
)
SELECT
    record_id,
    max(kind) FILTER (field = 'resultat_numerique') AS resultat_numerique,
    max(kind) FILTER (field = 'date_prelevement') AS date_prelevement,
    max(kind) FILTER (field = 'reseaux') AS reseaux
FROM kinds
GROUP BY record_id
