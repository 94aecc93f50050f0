WITH cells AS (
    SELECT code_prelevement, code_parametre, code_unite, max(resultat_numerique) AS value
    FROM raw_results
    WHERE isfinite(resultat_numerique) AND code_unite IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT
        a.code_parametre AS parametre_a, a.code_unite AS unite_a,
        b.code_parametre AS parametre_b, b.code_unite AS unite_b,
        count(*) AS n_samples,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value)
        END AS pearson
    FROM cells AS a
    JOIN cells AS b USING (code_prelevement)
    WHERE a.code_parametre < b.code_parametre
    GROUP BY ALL
    HAVING count(*) >= 30
)
SELECT * EXCLUDE (pearson), if(abs(pearson) < 1e-9, 0, pearson) AS correlation FROM pairs
