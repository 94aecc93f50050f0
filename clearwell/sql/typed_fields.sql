-- A select list: the scalar fields of a judged doc.
doc ->> 'code_departement' AS code_departement,
doc ->> 'nom_departement' AS nom_departement,
doc ->> 'code_prelevement' AS code_prelevement,
doc ->> 'code_parametre' AS code_parametre,
doc ->> 'code_parametre_se' AS code_parametre_se,
doc ->> 'code_parametre_cas' AS code_parametre_cas,
doc ->> 'libelle_parametre' AS libelle_parametre,
doc ->> 'libelle_parametre_maj' AS libelle_parametre_maj,
doc ->> 'libelle_parametre_web' AS libelle_parametre_web,
doc ->> 'code_type_parametre' AS code_type_parametre,
doc ->> 'code_lieu_analyse' AS code_lieu_analyse,
doc ->> 'resultat_alphanumerique' AS resultat_alphanumerique,
try_cast(doc ->> 'resultat_numerique' AS DOUBLE) AS resultat_numerique,
doc ->> 'libelle_unite' AS libelle_unite,
doc ->> 'code_unite' AS code_unite,
doc ->> 'limite_qualite_parametre' AS limite_qualite_parametre,
doc ->> 'reference_qualite_parametre' AS reference_qualite_parametre,
doc ->> 'code_commune' AS code_commune,
doc ->> 'nom_commune' AS nom_commune,
doc ->> 'nom_uge' AS nom_uge,
doc ->> 'nom_distributeur' AS nom_distributeur,
doc ->> 'nom_moa' AS nom_moa,
sampled_at AS date_prelevement,
doc ->> 'conclusion_conformite_prelevement' AS conclusion_conformite_prelevement,
doc ->> 'conformite_limites_bact_prelevement' AS conformite_limites_bact_prelevement,
doc ->> 'conformite_limites_pc_prelevement' AS conformite_limites_pc_prelevement,
doc ->> 'conformite_references_bact_prelevement' AS conformite_references_bact_prelevement,
doc ->> 'conformite_references_pc_prelevement' AS conformite_references_pc_prelevement,
doc ->> 'reference_analyse' AS reference_analyse,
doc ->> 'code_installation_amont' AS code_installation_amont,
doc ->> 'nom_installation_amont' AS nom_installation_amont
