WITH judged AS ({{judged_records}}),
chosen AS (
    SELECT batch_id, code_commune, code_parametre
    FROM record_batches
    WHERE batch_id IN (SELECT batch_id FROM judged GROUP BY batch_id HAVING count(reason) = 0)
    QUALIFY row_number() OVER (
        PARTITION BY code_commune, code_parametre ORDER BY landed_at DESC, batch_id DESC
    ) = 1
)
SELECT *
FROM (SELECT {{essential_fields}}, batch_id FROM judged)
SEMI JOIN chosen USING (batch_id, code_commune, code_parametre)
UNION ALL
SELECT reference_analyse, code_commune, code_parametre, date_prelevement, resultat_numerique, NULL
FROM ({{stored_rows}})
ANTI JOIN chosen USING (code_commune, code_parametre)
