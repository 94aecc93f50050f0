SELECT column_name, value, count(*) AS n_rows
FROM raw_results UNPIVOT (
    value FOR column_name IN (COLUMNS('^(conformite_.*|code_type_parametre|code_lieu_analyse)$'))
)
WHERE CASE column_name
    WHEN 'code_type_parametre' THEN value NOT IN ('N', 'O')
    WHEN 'code_lieu_analyse' THEN value NOT IN ('L', 'T')
    ELSE value NOT IN ('C', 'N', 'D', 'S')
END
GROUP BY ALL
