SELECT record_id, batch_id, reason FROM ({{judged_records}}) WHERE reason IS NOT NULL
