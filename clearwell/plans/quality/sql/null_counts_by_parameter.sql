SELECT
    parameter AS code_parametre, column_name, n_rows, n_missing, n_missing / n_rows AS missing_share
FROM ({{missing_cells}})
