SELECT response_id, pos, extract_id, {{essential_fields}}, {{network_count}}
FROM ({{judged_elements}})
WHERE reason IS NULL
