WITH readings AS ({{readings}}),
quartiles AS (
    SELECT
        code_commune, code_parametre, code_unite,
        list_sort(list(resultat_numerique))[(count(*) + 3) // 4] AS q1,
        list_sort(list(resultat_numerique))[(3 * count(*) + 3) // 4] AS q3
    FROM readings
    GROUP BY code_commune, code_parametre, code_unite
    HAVING count(*) >= 12
)
SELECT *
FROM readings
JOIN quartiles USING (code_commune, code_parametre, code_unite)
WHERE q3 > q1 AND resultat_numerique NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
