SELECT
    reference_analyse,
    code_parametre,
    resultat_alphanumerique,
    try_cast(replace(resultat_alphanumerique, ',', '.') AS DOUBLE) AS text_value,
    resultat_numerique AS measure,
    if(measure IS NULL, 'no_measure', 'differs') AS problem
FROM ({{finite_rows}})
WHERE regexp_full_match(trim(resultat_alphanumerique, ' '), '-?\d+([.,]\d+)?')
    AND (measure IS NULL OR abs(measure - text_value) > 1e-9 * abs(text_value))
