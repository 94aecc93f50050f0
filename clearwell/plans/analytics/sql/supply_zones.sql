WITH RECURSIVE uses AS (
    SELECT DISTINCT code_commune, entry.code AS network
    FROM ({{network_entries}})
    WHERE code_commune IS NOT NULL
),
reach AS (
    SELECT DISTINCT code_commune AS origin, code_commune
    FROM raw_results
    WHERE code_commune IS NOT NULL
    UNION
    SELECT origin, neighbour.code_commune
    FROM reach
    JOIN uses ON uses.code_commune = reach.code_commune
    JOIN uses AS neighbour ON neighbour.network = uses.network
    WHERE origin < neighbour.code_commune
),
zoned AS (
    SELECT code_commune, min(origin) AS zone FROM reach GROUP BY code_commune
),
sizes AS (
    SELECT zone, count(DISTINCT code_commune) AS n_communes, count(DISTINCT network) AS n_reseaux
    FROM zoned
    LEFT JOIN uses USING (code_commune)
    GROUP BY zone
)
SELECT * FROM zoned JOIN sizes USING (zone)
