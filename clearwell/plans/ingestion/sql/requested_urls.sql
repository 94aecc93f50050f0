-- Every url that each extract's walk asks for, with the fault that ends the walk there, if any.
WITH RECURSIVE answers AS (
    SELECT * EXCLUDE (page) FROM ({{opened_pages}}) WHERE is_last_attempt
),
walk AS (
    SELECT extract_id, first_url AS url, 1 AS page_no, []::VARCHAR[] AS visited FROM extract_runs
    UNION ALL
    SELECT extract_id, next_url, page_no + 1, list_append(visited, url)
    FROM walk
    JOIN answers USING (extract_id, url)
    WHERE is_sound AND next_url IS NOT NULL AND NOT list_contains(visited, url)
)
SELECT
    extract_id, page_no, response_id, n_records, next_url,
    CASE
        WHEN response_id IS NULL THEN 'no_response'
        WHEN list_contains(visited, url) THEN 'loop'
        WHEN http_status IS NULL OR http_status > 399 THEN 'http_error'
        WHEN NOT is_sound THEN 'bad_body'
    END AS fault
FROM walk
LEFT JOIN answers USING (extract_id, url)
