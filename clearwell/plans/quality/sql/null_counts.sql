WITH totals AS (
    SELECT
        field AS column_name,
        coalesce(sum(n_rows), 0)::BIGINT AS n_rows,
        coalesce(sum(n_missing), 0)::BIGINT AS n_missing
    FROM ({{result_fields}})
    LEFT JOIN ({{missing_cells}}) AS cells ON cells.column_name = field
    GROUP BY field
)
SELECT *, (sum(n_missing) OVER ())::BIGINT AS n_missing_total FROM totals
