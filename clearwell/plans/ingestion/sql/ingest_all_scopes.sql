SELECT {{typed_fields}}, {{network_count}}
FROM ({{ingested_documents}})
