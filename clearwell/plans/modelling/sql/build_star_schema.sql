WITH staged AS (
    SELECT
        nullif(trim(COLUMNS('^(code_.*|reference_analyse)$'), ' '), ''),
        coalesce([trim(r.code, ' ') FOR r IN reseaux IF trim(r.code, ' ') <> ''], []) AS networks
    FROM raw_results
),
links AS (
    SELECT DISTINCT reference_analyse, unnest(networks) AS network FROM staged
)
SELECT 'stg_results' AS model, count(*) AS n_rows, 0::BIGINT AS n_left_out FROM staged
UNION ALL
SELECT 'dim_commune', count(DISTINCT code_commune), count(*) - count(code_commune) FROM staged
UNION ALL
SELECT 'dim_parametre', count(DISTINCT code_parametre), count(*) - count(code_parametre) FROM staged
UNION ALL
SELECT 'fact_prelevement', count(DISTINCT code_prelevement), count(*) - count(code_prelevement)
FROM staged
UNION ALL
SELECT 'fact_analyse', count(DISTINCT reference_analyse), count(*) - count(reference_analyse)
FROM staged
UNION ALL
SELECT
    'dim_reseau', (SELECT count(DISTINCT network) FROM links), count(*) FILTER (len(networks) = 0)
FROM staged
UNION ALL
SELECT
    'bridge_analyse_reseau',
    (SELECT count(reference_analyse) FROM links),
    count(*) FILTER (len(networks) = 0 OR reference_analyse IS NULL)
FROM staged
