"""Data tests and business rules for stored results."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from clearwell.functions.measures import finite_or_null
from clearwell.functions.text import clean_text, plain_number
from clearwell.operators import checks
from clearwell.operators.rows import union_with_label, with_computed_column
from clearwell.operators.similarity import find_one_edit_pairs
from clearwell.plans.common import explode_networks
from clearwell.schema import (
    COMMUNE,
    DEPARTMENT,
    MEASURE,
    NETWORK_CODE,
    PARAMETER,
    REFERENCE,
    RESULT_TEXT,
    SAMPLE,
    SAMPLED_AT,
    VERDICT_CODES,
    VERDICT_COLUMNS,
)

REQUIRED_COLUMNS = (
    REFERENCE,
    SAMPLE,
    COMMUNE,
    PARAMETER,
    SAMPLED_AT,
    MEASURE,
    "libelle_unite",
)

# A parameter is numeric or qualitative, and is analysed in a laboratory or in the field.
ACCEPTED_VALUES = {
    **dict.fromkeys(VERDICT_COLUMNS, VERDICT_CODES),
    "code_type_parametre": ("N", "O"),
    "code_lieu_analyse": ("L", "T"),
}

# Sample-level attributes, which must be identical across all analyses of a sample.
SAMPLE_LEVEL_COLUMNS = (SAMPLED_AT, COMMUNE, *VERDICT_COLUMNS)

_RELATIVE_TOLERANCE = 1e-9


def count_missing_required_values(results_df: DataFrame) -> DataFrame:
    """Count the missing values in each required column."""
    not_null_checks = [
        replace(checks.not_null(results_df.schema[name]), name=name)
        for name in REQUIRED_COLUMNS
    ]
    report_df = checks.run_checks(results_df, not_null_checks).drop("expected")
    return report_df.withColumnsRenamed(
        {"check_name": "column_name", "observed": "n_failing"}
    )


def build_row_checks() -> list[checks.Check]:
    """Build the business rule checks that every row should pass."""
    measure = finite_or_null(MEASURE)
    is_qualitative = col("code_type_parametre") == "O"
    return [
        checks.rule("measure_not_negative", measure >= 0),
        checks.rule("commune_in_department", col(COMMUNE).startswith(col(DEPARTMENT))),
        checks.rule(
            "undetected_is_zero", ~col(RESULT_TEXT).startswith("<") | (measure == 0)
        ),
        checks.rule("qualitative_has_no_measure", ~is_qualitative | measure.isNull()),
    ]


def find_unlisted_codes(results_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Return commune and network codes in the results that are missing from the network listing."""
    relations = {
        "commune": (results_df, COMMUNE),
        "reseau": (explode_networks(results_df), NETWORK_CODE),
    }
    orphans = {
        name: checks.find_orphan_keys(
            child_df, listing_df, [foreign_key]
        ).withColumnRenamed(foreign_key, "code")
        for name, (child_df, foreign_key) in relations.items()
    }
    return union_with_label(orphans, "relation")


def find_measure_mismatches(results_df: DataFrame) -> DataFrame:
    """Return rows whose result text is a plain number but whose measure is missing or different."""
    parsed_value = col("text_value")
    measure = finite_or_null(MEASURE)
    exceeds_tolerance = (
        F.abs(measure - parsed_value) > F.abs(parsed_value) * _RELATIVE_TOLERANCE
    )
    mismatch_reason = when(measure.isNull(), "no_measure").when(
        exceeds_tolerance, "differs"
    )
    parsed_df = with_computed_column(
        results_df, "text_value", plain_number(RESULT_TEXT)
    )
    mismatches_df = parsed_df.filter(
        parsed_value.isNotNull() & mismatch_reason.isNotNull()
    )
    return mismatches_df.select(
        REFERENCE,
        PARAMETER,
        RESULT_TEXT,
        parsed_value,
        measure.alias("measure"),
        mismatch_reason.alias("problem"),
    )


def find_likely_typos(results_df: DataFrame, column: str) -> DataFrame:
    """Return name pairs at edit distance 1, with row counts to show the more common spelling."""
    names_df = results_df.select(clean_text(column).alias("name")).dropna()
    pairs_df = find_one_edit_pairs(
        names_df.groupBy("name").agg(count("*").alias("n_rows")), "name"
    )
    return pairs_df.select(
        *(
            col(f"{side}.{field}").alias(f"{field}_{side}")
            for field in ("name", "n_rows")
            for side in ("a", "b")
        )
    )
