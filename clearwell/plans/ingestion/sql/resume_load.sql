SELECT
    batch_id,
    count(*) FILTER (reason IS NULL) AS n_stored,
    count(reason) AS n_rejected,
    max(sampled_at) FILTER (reason IS NULL) AS date_max
FROM ({{judged_records}})
GROUP BY batch_id
