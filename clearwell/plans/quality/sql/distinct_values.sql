SELECT DISTINCT column_name, value
FROM raw_results UNPIVOT (value FOR column_name IN (code_commune, code_parametre))
