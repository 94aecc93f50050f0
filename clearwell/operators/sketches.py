"""Column profiling with fixed-size sketches, for tables too large to shuffle by value."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from clearwell.functions.expressions import quoted

# 2^14 registers give a standard error of 0.8% in about 16 kB.
_HLL_LG_CONFIG_K = 14

# Each scan task produces its own sketches. Merge them in buckets to avoid a single-task bottleneck.
_NUM_BUCKETS = 128

_MIN_SUPPORT = 0.001


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's distinct non-null values into a mergeable HyperLogLog sketch."""
    # Hash the values first because the sketch ignores empty strings.
    quoted_name = quoted(column)
    return expr(
        f"hll_sketch_agg(if({quoted_name} IS NULL, NULL, xxhash64({quoted_name})), {_HLL_LG_CONFIG_K})"
    )


def estimate_union_cardinality(sketch_col: str) -> Column:
    """Merge the sketches in a group and estimate the distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def approx_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count in one scan."""

    def build_aggregates(name: str) -> list[Column]:
        return [count(name).alias("n_filled"), distinct_sketch(name).alias("sketch")]

    by_column = _compute_partial_aggregates(df, columns, build_aggregates).groupBy(
        "column_name"
    )
    return by_column.agg(
        F.sum("n_filled").alias("n_filled"),
        estimate_union_cardinality("sketch").alias("approx_distinct"),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    """Return the frequent values of each string column, with their counts in ``n_rows``.

    ``support`` is the minimum fraction of a column's non-null rows that must hold the value. A
    globally frequent value is frequent in at least one bucket, so the first scan takes the top
    ``2 / support`` values per bucket. This gives no false negatives and bounds the number of
    candidates to broadcast. A second scan counts those candidates exactly.
    """
    if not _MIN_SUPPORT <= support <= 1:
        raise ValueError(f"the share must lie between {_MIN_SUPPORT} and 1")
    k = ceil(2 / support)

    def build_aggregates(name: str) -> list[Column]:
        return [expr(f"approx_top_k({quoted(name)}, {k}, {10 * k}).item").alias("top")]

    top_k_per_bucket = _compute_partial_aggregates(df, columns, build_aggregates)
    top_values = top_k_per_bucket.select("column_name", explode("top").alias("value"))
    candidates = top_values.distinct().withColumn("is_candidate", lit(True))
    unpivoted = df.unpivot([], list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    flagged = unpivoted.join(broadcast(candidates), ["column_name", "value"], "left")
    candidate = when(col("is_candidate"), col("value")).alias("value")
    counts = flagged.groupBy("column_name", candidate).agg(count("*").alias("n_rows"))
    frequency = col("n_rows") / F.sum("n_rows").over(Window.partitionBy("column_name"))
    frequent = counts.withColumn("_held", frequency).filter(col("_held") >= support)
    return frequent.filter("value IS NOT NULL").drop("_held")


def _compute_partial_aggregates(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], list[Column]],
) -> DataFrame:
    """Return one row of partial aggregates per ``column_name`` and bucket of input partitions."""
    column_structs = (
        struct(lit(name).alias("column_name"), *build_aggregates(name))
        for name in columns
    )
    aggregates = array(*column_structs)
    bucketed = df.select(*columns, (spark_partition_id() % _NUM_BUCKETS).alias("_part"))
    # Add an all-null row so an empty table still produces output. The aggregates ignore it.
    null_row = df.sparkSession.range(0, 1, 1, 1).select(lit(0).alias("_part"))
    bucketed = bucketed.unionByName(null_row, allowMissingColumns=True)
    return bucketed.groupBy("_part").agg(aggregates.alias("all")).select(inline("all"))
