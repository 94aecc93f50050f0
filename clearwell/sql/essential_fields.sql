-- A select list: the identifying fields and the measure of a judged doc.
doc ->> 'reference_analyse' AS reference_analyse,
doc ->> 'code_commune' AS code_commune,
doc ->> 'code_parametre' AS code_parametre,
sampled_at AS date_prelevement,
try_cast(doc ->> 'resultat_numerique' AS DOUBLE) AS resultat_numerique
