WITH labels AS (
    SELECT
        code_installation_amont AS code,
        date_prelevement AS seen_at,
        {'commune': code_commune, 'networks': coalesce([r.code FOR r IN reseaux], [])} AS detail,
        nullif(trim(nom_installation_amont, ' '), '') AS nom_installation_amont
    FROM raw_results
    WHERE code_installation_amont IS NOT NULL
)
SELECT
    code AS code_installation_amont,
    {{latest_labels}},
    count(DISTINCT detail.commune) AS n_communes,
    list_unique(flatten(list(detail.networks)))::BIGINT AS n_reseaux
FROM labels
GROUP BY code
