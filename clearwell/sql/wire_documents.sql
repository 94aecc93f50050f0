-- Each record with its JSON in doc, which is null if the payload is not well-formed.
SELECT *, try_cast(payload AS JSON) AS doc FROM wire_records
