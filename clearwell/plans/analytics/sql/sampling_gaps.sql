SELECT
    *,
    lag(date_prelevement) OVER (PARTITION BY code_commune, code_parametre ORDER BY date_prelevement)
        AS previous_at,
    (epoch_us(date_prelevement) - epoch_us(previous_at)) / 86400e6 AS gap_days
FROM (SELECT DISTINCT code_commune, code_parametre, date_prelevement FROM ({{stored_rows}}))
WHERE COLUMNS(*) IS NOT NULL
