WITH links AS (
    SELECT DISTINCT code_commune, code_reseau, annee
    FROM commune_networks
    WHERE code_commune IS NOT NULL AND code_reseau IS NOT NULL AND annee IS NOT NULL
),
samples AS (
    SELECT DISTINCT code_commune, entry.code AS code_reseau, code_prelevement, date_prelevement
    FROM ({{network_entries}})
    WHERE code_prelevement IS NOT NULL
)
SELECT
    code_commune, code_reseau, annee,
    count(DISTINCT code_prelevement) FILTER (year(date_prelevement) = annee) AS n_samples,
    max(date_prelevement) FILTER (year(date_prelevement) <= annee) AS last_sampled_at
FROM links
LEFT JOIN samples USING (code_commune, code_reseau)
GROUP BY code_commune, code_reseau, annee
