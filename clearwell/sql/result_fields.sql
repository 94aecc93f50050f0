-- The fields of a result, with the JSON types that each may have.
SELECT
    column_name AS field,
    CASE column_name
        WHEN 'resultat_numerique' THEN ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE']
        WHEN 'reseaux' THEN ['NULL', 'ARRAY']
        ELSE ['NULL', 'VARCHAR']
    END AS allowed
FROM (DESCRIBE raw_results)
