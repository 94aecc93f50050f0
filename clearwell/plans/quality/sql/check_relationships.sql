SELECT 'commune' AS relation, code_commune AS code, count(*) AS n_rows
FROM raw_results
ANTI JOIN commune_networks USING (code_commune)
WHERE code_commune IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'reseau', code_reseau, count(*)
FROM (SELECT unnest(list_distinct([r.code FOR r IN reseaux])) AS code_reseau FROM raw_results)
ANTI JOIN commune_networks USING (code_reseau)
WHERE code_reseau IS NOT NULL
GROUP BY ALL
