SELECT
    reseaux AS kind,
    (row_number() OVER (ORDER BY count(*) DESC, reseaux))::INTEGER AS position,
    count(*) AS n_records
FROM ({{value_kind}})
GROUP BY reseaux
