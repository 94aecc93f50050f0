SELECT *
FROM ({{delivered_rows}})
WHERE reference_analyse IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY reference_analyse ORDER BY received_at DESC, delivery_id DESC
) = 1
