"""The explicit schema of an analysis result, and the column groups that jobs share."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REFERENCE = "reference_analyse"
SAMPLE = "code_prelevement"
DEPARTMENT = "code_departement"
COMMUNE = "code_commune"
PARAMETER = "code_parametre"
UNIT = "code_unite"
SAMPLED_AT = "date_prelevement"
MEASURE = "resultat_numerique"
RESULT_TEXT = "resultat_alphanumerique"
NETWORKS = "reseaux"
NETWORK_CODE = "code_reseau"

# Result field names as returned by the API, in storage order.
FIELD_NAMES = (
    "code_departement",
    "nom_departement",
    "code_prelevement",
    "code_parametre",
    "code_parametre_se",
    "code_parametre_cas",
    "libelle_parametre",
    "libelle_parametre_maj",
    "libelle_parametre_web",
    "code_type_parametre",
    "code_lieu_analyse",
    "resultat_alphanumerique",
    "resultat_numerique",
    "libelle_unite",
    "code_unite",
    "limite_qualite_parametre",
    "reference_qualite_parametre",
    "code_commune",
    "nom_commune",
    "nom_uge",
    "nom_distributeur",
    "nom_moa",
    "date_prelevement",
    "conclusion_conformite_prelevement",
    "conformite_limites_bact_prelevement",
    "conformite_limites_pc_prelevement",
    "conformite_references_bact_prelevement",
    "conformite_references_pc_prelevement",
    "reference_analyse",
    "code_installation_amont",
    "nom_installation_amont",
    "reseaux",
)

# Schema of one element in a result's network array.
NETWORK_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("code", "nom", "debit")]
)

# All other fields are strings, including codes, which can contain leading zeros and letters.
_NON_STRING_TYPES = {
    MEASURE: DoubleType(),
    SAMPLED_AT: TimestampType(),
    NETWORKS: ArrayType(NETWORK_SCHEMA),
}

RESULT_SCHEMA = StructType(
    [
        StructField(name, _NON_STRING_TYPES.get(name, StringType()))
        for name in FIELD_NAMES
    ]
)

SCALAR_FIELDS = tuple(name for name in FIELD_NAMES if name != NETWORKS)
TEXT_FIELDS = tuple(name for name in FIELD_NAMES if name not in _NON_STRING_TYPES)

# A scope is the filter of one API request. A series adds the unit so that units are never mixed.
SCOPE_KEYS = (COMMUNE, PARAMETER)
SERIES_KEYS = (COMMUNE, PARAMETER, UNIT)

# Default commune and parameter (nitrates) for single-scope jobs.
DEFAULT_COMMUNE = "45234"
DEFAULT_PARAMETER = "1340"

BACTERIOLOGICAL_VERDICT = "conformite_limites_bact_prelevement"
CHEMICAL_VERDICT = "conformite_limites_pc_prelevement"
VERDICT_COLUMNS = tuple(name for name in FIELD_NAMES if name.startswith("conformite_"))

# Verdict codes from worst to best: non-compliant, waived, compliant, not measured.
VERDICT_CODES = ("N", "D", "C", "S")

# The name column for each actor role: management unit, distributor and owner.
ACTOR_ROLES = {"uge": "nom_uge", "distributeur": "nom_distributeur", "moa": "nom_moa"}
