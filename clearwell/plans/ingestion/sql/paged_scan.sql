SELECT extract_id, page_no, response_id, n_records, next_url IS NOT NULL AS has_next
FROM ({{requested_urls}})
WHERE fault IS NULL
