SELECT * FROM ({{wire_documents}}) WHERE json_type(doc) = 'OBJECT'
