SELECT
    table_name,
    count(is_row) - count(DISTINCT [reference_analyse]) FILTER (is_row) AS n_duplicates
FROM ({{result_tables}})
GROUP BY table_name
