SELECT
    reference_analyse, code_commune, date_prelevement,
    entry.code AS code_reseau, entry.nom AS nom_reseau, entry.debit AS debit_reseau
FROM ({{network_entries}})
