WITH judged AS ({{judged_records}}),
passing AS (
    SELECT batch_id
    FROM ({{batch_quality_checks}})
    WHERE rows_ok AND columns_ok AND unique_ok AND commune_ok AND parametre_ok
        AND dates_ok AND reseaux_ok
    EXCEPT
    SELECT batch_id FROM judged WHERE reason IS NOT NULL
)
SELECT record_id, batch_id, {{essential_fields}}, {{network_count}}
FROM judged
JOIN passing USING (batch_id)
