WITH stated AS (
    SELECT
        *,
        unnest(['limite', 'reference']) AS kind,
        replace(unnest([limite_qualite_parametre, reference_qualite_parametre]), ',', '.') AS text
    FROM ({{stored_rows}})
    WHERE isfinite(resultat_numerique) AND code_commune IS NOT NULL AND code_parametre IS NOT NULL
        AND date_prelevement IS NOT NULL
),
bounded AS (
    SELECT DISTINCT
        kind, code_commune, code_parametre, reference_analyse, date_prelevement, resultat_numerique,
        try_cast(regexp_extract(text, '>= *(\d+(\.\d+)?)', 1) AS DOUBLE) AS low,
        try_cast(regexp_extract(text, '<= *(\d+(\.\d+)?)', 1) AS DOUBLE) AS high
    FROM stated
)
SELECT
    kind, code_commune, code_parametre,
    year(date_prelevement)::INTEGER AS annee,
    count(*) AS n_judged,
    count(*) FILTER (resultat_numerique < low OR resultat_numerique > high) AS n_outside,
    n_outside / n_judged AS outside_share
FROM bounded
WHERE coalesce(low, high) IS NOT NULL
GROUP BY kind, code_commune, code_parametre, annee
