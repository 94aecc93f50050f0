SELECT
    response_id,
    pos,
    extract_id,
    coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
    if(json_type(doc, '$.reference_analyse') = 'VARCHAR', doc ->> 'reference_analyse', NULL)
        AS reference_analyse,
    if(json_type(doc, '$.date_prelevement') = 'VARCHAR', doc ->> 'date_prelevement', NULL)
        AS date_text,
    next_url
FROM ({{page_elements}})
WHERE is_sound
