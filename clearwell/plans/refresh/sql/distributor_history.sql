WITH instants AS (
    SELECT code_commune, date_prelevement, max(trim(nom_distributeur, ' ')) AS name
    FROM ({{stored_rows}})
    WHERE trim(nom_distributeur, ' ') <> '' AND code_commune IS NOT NULL
        AND date_prelevement IS NOT NULL
    GROUP BY ALL
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY code_commune ORDER BY date_prelevement)
        - row_number() OVER (PARTITION BY code_commune, name ORDER BY date_prelevement) AS island
    FROM instants
)
SELECT
    code_commune,
    min(date_prelevement) AS valid_from,
    lead(valid_from) OVER (PARTITION BY code_commune ORDER BY valid_from) AS valid_to,
    name AS nom_distributeur,
    count(*) AS n_instants
FROM islands
GROUP BY code_commune, name, island
