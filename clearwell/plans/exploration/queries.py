"""Filters and flattened views over a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from clearwell.functions.measures import is_infinite, is_missing
from clearwell.functions.times import parse_instant
from clearwell.operators import rows
from clearwell.plans.common import n_networks
from clearwell.schema import (
    COMMUNE,
    DEFAULT_COMMUNE,
    DEFAULT_PARAMETER,
    MEASURE,
    NETWORKS,
    PARAMETER,
    REFERENCE,
    RESULT_SCHEMA,
    SAMPLE,
    SAMPLED_AT,
    SCALAR_FIELDS,
    SCOPE_KEYS,
    UNIT,
)
from clearwell.sources.tables import read_table

_CORE_COLUMNS = (REFERENCE, *SCOPE_KEYS, SAMPLED_AT, MEASURE, UNIT)
_NETWORK_COLUMNS = {"code": "code_reseau", "nom": "nom_reseau", "debit": "debit_reseau"}


def filter_scope(
    spark: SparkSession,
    data_dir: str,
    commune: str = DEFAULT_COMMUNE,
    parameter: str = DEFAULT_PARAMETER,
) -> DataFrame:
    """Return the stored results for one commune and parameter."""
    results = read_table(spark, data_dir, "raw_results")
    scope_results = rows.where_equal(results, {COMMUNE: commune, PARAMETER: parameter})
    return scope_results.select(*SCALAR_FIELDS, n_networks())


def filter_requested_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored results for every scope requested by at least one extract."""
    results = read_table(spark, data_dir, "raw_results").select(*_CORE_COLUMNS)
    return rows.where_in(
        results, read_table(spark, data_dir, "extract_runs").select(*SCOPE_KEYS)
    )


def filter_period(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-01",
    end: str = "2025-01-01",
) -> DataFrame:
    """Return the results sampled in ``[start, end)``. Both bounds are ISO-8601 strings."""
    results = read_table(spark, data_dir, "raw_results").select(*_CORE_COLUMNS)
    return rows.where_between(
        results, SAMPLED_AT, *map(datetime.fromisoformat, (start, end))
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the results with a missing measure and flag those with an infinite one."""
    non_missing = rows.where_present(
        read_table(spark, data_dir, "raw_results"), MEASURE
    )
    return non_missing.select(
        REFERENCE, *SCOPE_KEYS, MEASURE, is_infinite(MEASURE).alias("is_infinite")
    )


def measure_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each result's measure is missing or infinite."""
    return read_table(spark, data_dir, "raw_results").select(
        REFERENCE,
        is_missing(RESULT_SCHEMA[MEASURE]).alias("is_missing"),
        is_infinite(MEASURE).alias("is_infinite"),
    )


def unnest_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each result's network array into one row per element."""
    results = read_table(spark, data_dir, "raw_results")
    return rows.unnest(
        results, NETWORKS, [REFERENCE, COMMUNE, SAMPLED_AT], _NETWORK_COLUMNS
    )


def preview_networks(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the first ``count`` flattened network rows in a deterministic order."""
    flattened = unnest_networks(spark, data_dir)
    return rows.take_ordered(flattened, flattened.columns, count)


def project_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each result's first network into top-level columns, keeping one row per result."""
    first_network = get(NETWORKS, 0)
    network_columns = (
        first_network[field].alias(name) for field, name in _NETWORK_COLUMNS.items()
    )
    return read_table(spark, data_dir, "raw_results").select(
        REFERENCE, *network_columns
    )


def concat_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the older extract, the raw table and the feed as batches 1 to 3, keeping duplicates."""
    narrow_results = read_table(spark, data_dir, "narrow_results")
    extracts = (
        narrow_results.withColumn(SAMPLED_AT, parse_instant(SAMPLED_AT)),
        read_table(spark, data_dir, "raw_results"),
        read_table(spark, data_dir, "result_feed"),
    )
    flattened = (
        extract.select("*", n_networks()).drop(NETWORKS) for extract in extracts
    )
    unioned = rows.union_with_label(dict(enumerate(flattened, start=1)), "batch_no")
    return unioned.select(
        "batch_no",
        "delivery_id",
        REFERENCE,
        SAMPLE,
        *SCOPE_KEYS,
        SAMPLED_AT,
        MEASURE,
        UNIT,
        "n_reseaux"
    )
