WITH documents AS ({{page_elements}})
SELECT * FROM ({{judged_documents}})
