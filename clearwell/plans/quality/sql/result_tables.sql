-- The rows of all tables of results. An empty table has one row, whose is_row is null.
SELECT *
FROM (VALUES ('raw_results'), ('result_feed'), ('narrow_results')) AS names(table_name)
LEFT JOIN (
    SELECT 'raw_results' AS table_name, true AS is_row, reference_analyse, date_prelevement
    FROM ({{stored_rows}})
    UNION ALL
    SELECT 'result_feed', true, reference_analyse, date_prelevement FROM ({{delivered_rows}})
    UNION ALL
    SELECT 'narrow_results', true, reference_analyse, sampled_at FROM ({{parse_utc}})
) USING (table_name)
