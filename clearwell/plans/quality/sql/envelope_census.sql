WITH bodies AS (
    SELECT http_status, try_cast(body AS JSON) AS page FROM api_pages
),
keys AS (
    SELECT http_status, key AS field, {{json_kind}} AS kind
    FROM bodies, json_each(page)
    WHERE json_type(page) = 'OBJECT'
    UNION ALL
    SELECT http_status, '', 'unreadable' FROM bodies WHERE json_type(page) IS DISTINCT FROM 'OBJECT'
)
SELECT http_status, field, kind, count(*) AS n_responses FROM keys GROUP BY ALL
