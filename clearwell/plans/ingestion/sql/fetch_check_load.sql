WITH contents AS (
    SELECT
        walked.extract_id,
        bool_or(reason <> 'bad_date') AS has_misfit,
        max(sampled_at) AS latest
    FROM ({{paged_scan}}) AS walked
    JOIN ({{judged_elements}}) USING (response_id)
    GROUP BY walked.extract_id
),
judged AS (
    SELECT
        *,
        CASE
            WHEN outcome NOT IN ('ok', 'empty', 'bad_record') THEN 'fetch'
            WHEN has_misfit THEN 'schema'
            WHEN NOT rows_ok THEN 'rows'
            WHEN NOT columns_ok THEN 'columns'
            WHEN NOT unique_ok THEN 'unique'
            WHEN NOT (commune_ok AND parametre_ok) THEN 'scope'
            WHEN NOT dates_ok THEN 'dates'
            WHEN NOT reseaux_ok THEN 'reseaux'
        END AS unmet
    FROM extract_runs
    JOIN ({{ingest_receipts}}) USING (extract_id)
    JOIN ({{extract_quality_checks}}) USING (extract_id)
    LEFT JOIN contents USING (extract_id)
),
ranked AS (
    SELECT
        *,
        unmet IS NULL AND row_number() OVER (
            PARTITION BY code_commune, code_parametre, unmet
            ORDER BY started_at DESC, extract_id DESC
        ) = 1 AS is_loaded
    FROM judged
)
SELECT
    extract_id,
    coalesce(unmet, if(is_loaded, 'loaded', 'superseded')) AS outcome,
    if(is_loaded, n_fetched, 0) AS n_stored,
    if(is_loaded, latest, NULL) AS date_max
FROM ranked
