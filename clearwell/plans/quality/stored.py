"""Profiling and validation for stored results tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct

from clearwell.functions.measures import is_missing
from clearwell.operators import checks, profile
from clearwell.operators.conform import require_types
from clearwell.schema import (
    COMMUNE,
    FIELD_NAMES,
    MEASURE,
    NETWORKS,
    PARAMETER,
    REFERENCE,
    RESULT_SCHEMA,
    SAMPLED_AT,
    SCOPE_KEYS,
)


def validate_load(results_df: DataFrame) -> DataFrame:
    """Return the row count, distinct analysis count and date range.

    Raises if the date, measure or networks column was stored with the wrong type.
    """
    require_types(results_df, RESULT_SCHEMA, [SAMPLED_AT, MEASURE, NETWORKS])
    return results_df.agg(
        count("*").alias("nombre_lignes"),
        count_distinct(REFERENCE).alias("nombre_analyses_uniques"),
        *profile.time_span(SAMPLED_AT),
    )


def profile_table(results_df: DataFrame) -> DataFrame:
    """Return a single-row profile of the table, computed in one scan.

    Covers shape, duplicates, missing values, distinct codes, date coverage and network arrays.
    """
    return results_df.agg(
        *profile.shape(results_df),
        profile.duplicate_count(REFERENCE).alias("n_duplicates"),
        profile.count_missing_cells(results_df).alias("n_missing"),
        count_distinct(COMMUNE).alias("n_communes"),
        count_distinct(PARAMETER).alias("n_parametres"),
        *profile.time_coverage(SAMPLED_AT),
        (count_if(is_missing(results_df.schema[NETWORKS])) == 0).alias("structure_ok"),
    )


def profile_scopes(results_df: DataFrame) -> DataFrame:
    """Return row count, uniqueness and date coverage metrics for each scope."""
    metrics_df = results_df.groupBy(*SCOPE_KEYS).agg(
        count("*").alias("n_rows"),
        count_distinct(REFERENCE).alias("n_analyses"),
        profile.duplicate_count(REFERENCE).alias("n_duplicates"),
        *profile.time_coverage(SAMPLED_AT),
    )
    return metrics_df.withColumns(
        {"unique_ok": col("n_duplicates") == 0, "dates_ok": col("n_null_dates") == 0}
    )


def find_duplicate_references(results_df: DataFrame) -> DataFrame:
    """Return duplicated references. One version means exact duplicates; more indicate a conflict."""
    versions_df = profile.find_duplicate_key_versions(
        results_df, [REFERENCE], keep=SCOPE_KEYS
    )
    return versions_df.groupBy(REFERENCE).agg(
        (F.sum("n_copies") - 1).alias("n_duplicates"),
        count("*").alias("n_versions"),
        count_distinct(struct(*SCOPE_KEYS)).alias("n_scopes"),
    )


def build_structural_checks(results_df: DataFrame) -> list[checks.Check]:
    """Build the column count, uniqueness and type checks that every results table must pass."""
    return [
        checks.column_count(results_df, len(FIELD_NAMES)),
        checks.unique(REFERENCE),
        checks.numeric(results_df.schema[MEASURE]),
        checks.timestamp(results_df.schema[SAMPLED_AT]),
        checks.array(results_df.schema[NETWORKS]),
    ]


def build_request_checks(
    commune: str, parameter: str, expected_rows: int | None
) -> list[checks.Check]:
    """Build the additional row count, commune and parameter checks for a single-scope extract."""
    return [
        checks.row_count(expected_rows),
        checks.check_constant(COMMUNE, commune),
        checks.check_constant(PARAMETER, parameter),
    ]
