SELECT *, count(*) OVER (PARTITION BY reference_analyse) AS n_copies
FROM ({{finite_rows}})
WHERE reference_analyse IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY reference_analyse
    ORDER BY
        date_prelevement DESC NULLS LAST, resultat_numerique DESC NULLS LAST,
        resultat_alphanumerique DESC NULLS LAST, code_prelevement DESC NULLS LAST,
        code_commune DESC NULLS LAST, code_parametre DESC NULLS LAST, code_unite DESC NULLS LAST,
        limite_qualite_parametre DESC NULLS LAST
) = 1
