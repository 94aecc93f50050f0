WITH fits AS (
    SELECT
        code_commune, code_parametre, code_unite,
        count(*) AS n_readings,
        avg(resultat_numerique) AS value_mean,
        regr_slope(resultat_numerique, epoch(date_prelevement) / (365.25 * 86400)) AS slope
    FROM ({{readings}})
    GROUP BY ALL
    HAVING count(DISTINCT date_prelevement) >= 10
)
SELECT * EXCLUDE (slope), if(abs(slope) < 1e-9, 0, slope) AS slope_per_year FROM fits
