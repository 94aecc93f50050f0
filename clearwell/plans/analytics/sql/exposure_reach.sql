WITH RECURSIVE neighbours AS (
    SELECT DISTINCT annee, one.code_commune AS near, other.code_commune AS far
    FROM commune_networks AS one
    JOIN commune_networks AS other USING (annee, code_reseau)
    WHERE one.code_commune <> other.code_commune
),
reach (annee, code_commune, hops, nearest_source) USING KEY (annee, code_commune) AS (
    SELECT DISTINCT year(date_prelevement)::INTEGER, code_commune, 0, code_commune
    FROM ({{stored_rows}})
    WHERE conformite_limites_bact_prelevement = 'N' AND code_commune IS NOT NULL
        AND date_prelevement IS NOT NULL
    UNION ALL
    SELECT reach.annee, far, min(reach.hops) + 1, min(reach.nearest_source)
    FROM reach
    JOIN neighbours ON neighbours.annee = reach.annee AND near = reach.code_commune
    ANTI JOIN recurring.reach AS known ON known.annee = reach.annee AND known.code_commune = far
    GROUP BY reach.annee, far
)
SELECT * FROM reach
