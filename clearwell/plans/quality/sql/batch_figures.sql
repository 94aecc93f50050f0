WITH objects AS (
    SELECT
        *,
        if(json_type(doc, '$.date_prelevement') = 'VARCHAR', doc ->> 'date_prelevement', NULL)
            AS date_text,
        {{iso_instant}} AS date_prelevement,
        nullif(json_extract(doc, '$.reference_analyse')::VARCHAR, 'null') AS analysis,
        nullif(json_extract(doc, '$.code_commune')::VARCHAR, 'null') AS commune,
        nullif(json_extract(doc, '$.code_parametre')::VARCHAR, 'null') AS parametre
    FROM ({{wire_objects}})
),
cells AS (
    SELECT
        batch_id,
        count(DISTINCT m.key) AS n_keys,
        count(*) FILTER (json_type(m.value) <> 'NULL') AS n_filled
    FROM objects, json_each(doc) AS m
    GROUP BY batch_id
)
SELECT
    batch_id,
    expected_rows,
    count(doc) AS n_rows,
    coalesce(max(n_keys), 0) AS n_columns,
    n_rows - count(DISTINCT [analysis]) FILTER (doc IS NOT NULL) AS n_duplicates,
    n_rows * n_columns - coalesce(max(n_filled), 0) AS n_missing,
    count(DISTINCT commune) AS n_communes,
    count(DISTINCT parametre) AS n_parametres,
    coalesce(bool_and(commune = to_json(code_commune)::VARCHAR), false) AS commune_ok,
    coalesce(bool_and(parametre = to_json(code_parametre)::VARCHAR), false) AS parametre_ok,
    list(DISTINCT commune ->> '$') FILTER (commune LIKE '"%') AS commune_list,
    list(DISTINCT parametre ->> '$') FILTER (parametre LIKE '"%') AS parametre_list,
    count(*) FILTER (
        json_type(doc, '$.resultat_numerique') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    ) AS n_not_numeric,
    n_rows - count(date_prelevement) AS n_undated,
    n_rows - count(*) FILTER (json_type(doc, '$.reseaux') = 'ARRAY') AS n_not_listed,
    {{date_span}}
FROM record_batches
LEFT JOIN objects USING (batch_id)
LEFT JOIN cells USING (batch_id)
GROUP BY batch_id, expected_rows
