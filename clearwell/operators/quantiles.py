"""Exact quantiles per key, without sorting or collecting any key's values."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    log,
    signum,
    struct,
    when,
)

from clearwell.operators.joins import join_skewed
from clearwell.storage.scratch import materialize

# Enough bins to distinguish values with four significant digits in a single pass.
BINS = 16_384

# Upper bound on abs(ln(abs(x))) for any finite, non-zero double x.
_LOG_RANGE = 750


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Fraction],
    n_bins: int = BINS,
) -> DataFrame:
    """Return each key's row count ``n`` and the value at rank ``ceil(q * n)`` for each named ``q``.

    Values must be finite and keys must be non-null. A histogram, pre-aggregated within each task,
    locates the bin containing each rank. Usually that bin has a single distinct value, which is
    the quantile. Otherwise another pass subdivides only that bin, so a task handles a bounded
    number of bins per key regardless of the key's row count or value cardinality.
    """
    if not all(0 < quantile <= 1 for quantile in quantiles.values()):
        raise ValueError("quantiles must lie above 0 and at or below 1")
    df = df.select(*keys, col(value_column).alias("_value"))
    value = col("_value")

    signed_log = signum(value) * (log(F.abs(value)) + _LOG_RANGE)
    histogram = _build_histogram(df, keys, coalesce(floor(signed_log * n_bins), lit(0)))
    ranks = (
        struct(lit(name).alias("_name"), _quantile_rank(quantile).alias("_rank"))
        for name, quantile in quantiles.items()
    )
    candidate_bins = histogram.select(
        "*", col("_total").alias("n"), inline(array(*ranks))
    )
    rank_bins = _find_rank_bins(candidate_bins, keys)

    is_resolved = col("_low") == col("_high")
    resolved = rank_bins.filter(is_resolved)
    while not (unresolved := rank_bins.filter(~is_resolved)).isEmpty():
        low, high = col("_low"), col("_high")
        bin_rows = join_skewed(df, materialize(unresolved), keys).filter(
            value.between(low, high)
        )
        sub_bin_index = floor((value - low) / (high - low) * n_bins)
        histogram = _build_histogram(
            bin_rows, [*keys, "n", "_name", "_rank"], sub_bin_index
        )
        rank_bins = _find_rank_bins(histogram, keys)
        resolved = resolved.union(rank_bins.filter(is_resolved))

    quantile_aggs = (
        F.max(when(col("_name") == name, col("_low"))).alias(name) for name in quantiles
    )
    return resolved.groupBy(*keys, "n").agg(*quantile_aggs)


def _quantile_rank(quantile: Fraction) -> Column:
    return expr(
        f"(_total * {quantile.numerator} + {quantile.denominator - 1}) div {quantile.denominator}"
    )


def _build_histogram(
    df: DataFrame, group_keys: Sequence[str], bin_index: Column
) -> DataFrame:
    counts = df.groupBy(*group_keys, bin_index.alias("_bin")).agg(
        count("*").alias("_count"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    cumulative_window = Window.partitionBy(*group_keys).orderBy("_bin")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "_below": F.sum("_count").over(cumulative_window) - col("_count"),
            "_total": F.sum("_count").over(unbounded_window),
        }
    )


def _find_rank_bins(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bin containing each target rank, with the rank relative to the bin's start."""
    rebased = histogram.withColumn("_rank", col("_rank") - col("_below"))
    rank_bins = rebased.filter(col("_rank").between(1, col("_count")))
    return materialize(rank_bins.select(*keys, "n", "_name", "_rank", "_low", "_high"))
