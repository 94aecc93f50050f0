WITH winners AS ({{last_deliveries}})
SELECT *, 'kept' AS origin FROM ({{stored_rows}}) ANTI JOIN winners USING (reference_analyse)
UNION ALL BY NAME
SELECT *, 'updated' AS origin FROM winners SEMI JOIN raw_results USING (reference_analyse)
UNION ALL BY NAME
SELECT *, 'inserted' AS origin FROM winners ANTI JOIN raw_results USING (reference_analyse)
