SELECT
    * EXCLUDE (body),
    try_cast(body AS JSON) AS page,
    coalesce(http_status < 400 AND json_type(page, '$.data') = 'ARRAY', false) AS has_data,
    has_data AND coalesce(json_type(page, '$.next') IN ('VARCHAR', 'NULL'), false) AS is_sound,
    nullif(json_extract_string(page, '$.next'), '') AS next_url,
    json_array_length(page, '$.data')::BIGINT AS n_records,
    response_id = max(response_id) OVER (PARTITION BY extract_id, url) AS is_last_attempt
FROM api_pages
