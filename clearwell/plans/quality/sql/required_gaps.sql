-- A select list: how many rows lack each required column.
count(*) - count(COLUMNS([
    'reference_analyse', 'code_prelevement', 'code_commune', 'code_parametre', 'date_prelevement',
    'libelle_unite'
])),
count(*) - count(nullif(resultat_numerique, 'NaN'::DOUBLE)) AS resultat_numerique
