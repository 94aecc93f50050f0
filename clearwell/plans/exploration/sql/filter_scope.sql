SELECT * EXCLUDE (reseaux), coalesce(len(reseaux), 0) AS n_reseaux
FROM ({{stored_rows}})
WHERE code_commune = '45234' AND code_parametre = '1340'
