-- An expression: the JSON type of the column value.
CASE coalesce(json_type(value), 'ABSENT')
    WHEN 'VARCHAR' THEN 'string'
    WHEN 'BIGINT' THEN 'number'
    WHEN 'UBIGINT' THEN 'number'
    WHEN 'DOUBLE' THEN 'number'
    ELSE lower(coalesce(json_type(value), 'ABSENT'))
END
