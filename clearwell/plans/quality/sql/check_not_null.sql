WITH gaps AS (
    SELECT 'raw_results' AS table_name, {{required_gaps}} FROM raw_results
    UNION ALL BY NAME
    SELECT 'result_feed' AS table_name, {{required_gaps}} FROM result_feed
)
SELECT table_name, column_name, n_failing, n_failing = 0 AS passed
FROM gaps UNPIVOT (n_failing FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
