SELECT
    received_at::DATE AS received_on,
    count(*) AS n_rows,
    count(*) - count(reference_analyse) AS n_null_references,
    count(*) - count(date_prelevement) AS n_null_dates,
    count(*) - count(reseaux) AS n_null_lists,
    count(*) FILTER (resultat_numerique IS NULL OR isnan(resultat_numerique)) AS n_missing,
    count(*) FILTER (isinf(resultat_numerique)) AS n_infinite,
    {{date_span}}
FROM ({{delivered_rows}})
GROUP BY received_on
