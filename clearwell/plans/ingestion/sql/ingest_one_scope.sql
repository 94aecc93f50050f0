{{ingest_all_scopes}}
WHERE requested_commune = '45234' AND requested_parameter = '1340'
