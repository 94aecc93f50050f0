SELECT table_name, count(is_row) - count(date_prelevement) AS n_null_dates, {{date_span}}
FROM ({{result_tables}})
GROUP BY table_name
