SELECT
    reference_analyse,
    reseaux[1].code AS code_reseau,
    reseaux[1].nom AS nom_reseau,
    reseaux[1].debit AS debit_reseau
FROM raw_results
