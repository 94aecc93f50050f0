SELECT
    * EXCLUDE (page),
    unnest(range(n_records))::INTEGER AS pos,
    unnest(json_extract(page, '$.data[*]')) AS doc
FROM ({{opened_pages}})
WHERE has_data
