SELECT
    reference_analyse,
    date_prelevement AS date_text,
    {{iso_instant}} AS sampled_at,
    CASE
        WHEN coalesce(date_text, '') = '' THEN 'missing'
        WHEN sampled_at IS NULL THEN 'invalid'
        ELSE 'ok'
    END AS status
FROM narrow_results
