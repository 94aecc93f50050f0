"""Column expressions and transformations shared across pipeline stages."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    isnotnull,
    when,
)

from clearwell.functions.expressions import is_true, all_not_null
from clearwell.functions.lists import list_length, format_list
from clearwell.functions.measures import is_finite
from clearwell.functions.times import utc_year
from clearwell.operators.skew import Job, apply_per_key_distinct
from clearwell.schema import (
    BACTERIOLOGICAL_VERDICT,
    CHEMICAL_VERDICT,
    COMMUNE,
    MEASURE,
    NETWORK_SCHEMA,
    NETWORK_CODE,
    NETWORKS,
    REFERENCE,
    SAMPLE,
    SAMPLED_AT,
    SERIES_KEYS,
)

READING_COLUMNS = (REFERENCE, *SERIES_KEYS, SAMPLED_AT, MEASURE)


def filter_finite_measures(results: DataFrame, *required_columns: str) -> DataFrame:
    """Keep the rows with a finite measure and no nulls in ``required_columns``."""
    return results.filter(all_not_null(*required_columns) & is_finite(MEASURE))


def get_distinct_readings(results: DataFrame) -> DataFrame:
    """Return the deduplicated readings that have series keys, a timestamp and a finite measure."""
    return (
        filter_finite_measures(results, *SERIES_KEYS, SAMPLED_AT)
        .select(*READING_COLUMNS)
        .distinct()
    )


def apply_per_series(results: DataFrame, job: Job) -> DataFrame:
    """Apply a multi-step job to the distinct readings, shuffling all but the largest series once."""
    readings = filter_finite_measures(results, *SERIES_KEYS, SAMPLED_AT).select(
        *READING_COLUMNS
    )
    return apply_per_key_distinct(readings, SERIES_KEYS, job)


def reading_aggregates(*statistics: str) -> list[Column]:
    """Build the aggregates ``n_readings`` and ``value_<statistic>`` for any of min, mean and max."""
    agg_exprs = (
        expr(f"{name}({MEASURE})").alias(f"value_{name}") for name in statistics
    )
    return [count("*").alias("n_readings"), *agg_exprs]


def sampling_year(timestamp_column: str = SAMPLED_AT) -> Column:
    return utc_year(timestamp_column).alias("annee")


def fails_limits() -> Column:
    """Return true if either verdict on the mandatory limits fails, else false if one passes, else null."""

    def any_verdict_equals(code: str) -> Column:
        return (col(BACTERIOLOGICAL_VERDICT) == code) | (col(CHEMICAL_VERDICT) == code)

    return when(any_verdict_equals("N"), True).when(any_verdict_equals("C"), False)


def is_failure(verdict_column: str) -> Column:
    return is_true(col(verdict_column) == "N")


def explode_networks(results: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode each result into one row per distinct ``code_reseau``, retaining ``keep_columns``."""
    codes = explode(array_distinct(f"{NETWORKS}.code")).alias(NETWORK_CODE)
    return results.select(*keep_columns, codes).filter(isnotnull(NETWORK_CODE))


def aggregate_by_sample(
    results: DataFrame,
    aggregations: Mapping[str, tuple[Callable[[Column], Column], Column]],
    location_columns: Sequence[str] = (COMMUNE,),
) -> DataFrame:
    """Return one row per sample, with its earliest date (``sampled_at``) and minimum location codes.

    Each aggregation pairs a function with its input column. The function must be able to merge its
    own partial results, as ``F.max`` can. Taking the minimum of a string forces a sort aggregate,
    so the rows are first reduced by a hash aggregate with the location columns in the grouping key.
    """
    partial_aggs = (
        agg_func(column).alias(name)
        for name, (agg_func, column) in aggregations.items()
    )
    final_aggs = (
        agg_func(col(name)).alias(name) for name, (agg_func, _) in aggregations.items()
    )
    by_location = results.filter(isnotnull(SAMPLE)).groupBy(SAMPLE, *location_columns)
    pre_aggregated = by_location.agg(
        F.min(SAMPLED_AT).alias("sampled_at"), *partial_aggs
    )
    min_aggs = (F.min(name).alias(name) for name in ("sampled_at", *location_columns))
    return pre_aggregated.groupBy(SAMPLE).agg(*min_aggs, *final_aggs)


def n_networks() -> Column:
    # Count a single struct field so that Spark can prune the others from the scan.
    return list_length(f"{NETWORKS}.code").alias("n_reseaux")


def networks_text() -> Column:
    return format_list(NETWORKS, NETWORK_SCHEMA.names).alias("reseaux_text")
