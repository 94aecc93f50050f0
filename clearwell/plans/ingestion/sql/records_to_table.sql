SELECT
    record_id,
    {{typed_fields}},
    coalesce(
        array_to_string(
            [
                concat(entry ->> 'code', '|', entry ->> 'nom', '|', entry ->> 'debit')
                FOR entry IN json_extract(doc, '$.reseaux[*]')
            ],
            ';'
        ),
        ''
    ) AS reseaux_text
FROM ({{judged_records}})
WHERE reason IS NULL
