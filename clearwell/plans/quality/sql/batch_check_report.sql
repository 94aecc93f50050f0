SELECT
    batch_id, check_name, observed, expected,
    coalesce(observed = expected AND holds, false) AS passed
FROM ({{batch_figures}}), LATERAL (
    VALUES
        ('rows', n_rows, expected_rows, true),
        ('columns', n_columns, 32, true),
        ('unique', n_duplicates, 0, true),
        ('commune', n_communes, 1, commune_ok),
        ('parametre', n_parametres, 1, parametre_ok),
        ('numeric', n_not_numeric, 0, true),
        ('dates', n_undated, 0, true),
        ('reseaux', n_not_listed, 0, true)
) AS checks (check_name, observed, expected, holds)
