WITH documents AS ({{wire_documents}})
SELECT * FROM ({{judged_documents}})
