SELECT
    column_name,
    (row_number() OVER (ORDER BY n_missing DESC, column_name))::INTEGER AS position,
    n_missing,
    n_missing_total
FROM ({{null_counts}})
WHERE n_missing > 0
