"""Skew-resistant window operations that spread each key across multiple tasks.

A window partitioned only by key sorts all rows of the largest key in a single task. These
operators first split each key into contiguous ranges called *slices*. Each slice is windowed
independently, then a second window over one or two boundary rows per slice propagates results
across slices.

Throughout this module, the ``order`` column must be non-null and unique within each key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    when,
)

from clearwell.functions.times import period_number

SLICE_WIDTH = timedelta(days=5)

_SLICE_COLUMN = "_slice"
_IS_SLICE_END_COLUMN = "_closes_slice"


@dataclass(frozen=True)
class Combiner:
    """An associative aggregation that ignores nulls, applied over window rows or across columns."""

    over_rows: Callable[[Column], Column]
    over_columns: Callable[..., Column]


SUM = Combiner(F.sum, lambda *cols: sum(coalesce(col, lit(0)) for col in cols))
MAX = Combiner(F.max, greatest)


def slice_by_time(
    rows: DataFrame, timestamp_col: str, width: timedelta = SLICE_WIDTH
) -> DataFrame:
    """Assign fixed-width time slices without a shuffle. Suits keys with one row per timestamp."""
    return rows.withColumn(_SLICE_COLUMN, period_number(timestamp_col, width))


def slice_by_range(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Assign evenly sized slices for any distribution of ``order``. Requires a range shuffle."""
    return rows.repartitionByRange(*keys, order).withColumn(
        _SLICE_COLUMN, spark_partition_id()
    )


def unsliced(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Assign a single slice. Use instead of ``slice_by_range`` when every key fits in one task."""
    return rows.withColumn(_SLICE_COLUMN, lit(0))


def with_previous_order_value(
    sliced: DataFrame, keys: Sequence[str], order: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the previous row's ``order`` value within each key."""
    slice_window = _slice_window(keys).orderBy(order)
    per_slice = sliced.withColumns(
        {
            output_col: lag(order).over(slice_window),
            _IS_SLICE_END_COLUMN: lead(order).over(slice_window).isNull(),
        }
    )
    is_boundary = F.col(output_col).isNull() | F.col(_IS_SLICE_END_COLUMN)
    boundary_window = Window.partitionBy(*keys, _lane(is_boundary)).orderBy(order)
    previous = coalesce(output_col, lag(order).over(boundary_window))
    return per_slice.withColumn(output_col, previous).drop(
        _SLICE_COLUMN, _IS_SLICE_END_COLUMN
    )


def with_running_aggregate(
    sliced: DataFrame,
    keys: Sequence[str],
    order: str,
    output_col: str,
    value: Column,
    combiner: Combiner,
) -> DataFrame:
    """Add ``output_col``, a running aggregate of ``value`` per key, excluding the current row."""
    slice_window = _slice_window(keys).orderBy(order)
    per_slice = sliced.withColumns(
        {
            output_col: combiner.over_rows(value).over(
                slice_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "_carry": combiner.over_rows(value).over(_cumulative_window(slice_window)),
            _IS_SLICE_END_COLUMN: lead(order).over(slice_window).isNull(),
        }
    )
    with_preceding = _aggregate_preceding_slices(
        per_slice, keys, {"_carry": combiner}, Window.unboundedPreceding
    )
    running_agg = combiner.over_columns(F.col("_carry"), F.col(output_col))
    return with_preceding.withColumn(output_col, running_agg).drop(
        "_carry", _SLICE_COLUMN, _IS_SLICE_END_COLUMN
    )


def aggregate_trailing_window(
    rows: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    span: timedelta,
    combiners: Mapping[str, Combiner],
) -> DataFrame:
    """Aggregate each column in ``combiners`` over a trailing ``span``, inclusive of both bounds.

    A sliding frame would recompute the whole window for every row. Instead, each window is split
    into a suffix (tail) of its first slice, zero or more full slices, and a prefix (head) of the
    current slice. Suffixes are computed from a copy of each row shifted forward by ``span``.
    Prefixes and suffixes are cumulative, so the work is linear. Nothing is subtracted, so a large
    value leaves no floating-point error after it exits the window.
    """
    if span <= timedelta(0) or span.microseconds:
        raise ValueError("the span must be a positive whole number of seconds")
    span_seconds = int(span.total_seconds())
    width = timedelta(seconds=gcd(span_seconds, int(SLICE_WIDTH.total_seconds())))

    is_shifted = F.col("_echo")
    shifted_timestamp = timestamp_micros(
        unix_micros(timestamp_col) + span_seconds * 1_000_000
    )
    duplicated = rows.select(
        *keys, timestamp_col, *combiners, explode(lit([False, True])).alias("_echo")
    )
    duplicated = duplicated.withColumn(
        timestamp_col,
        when(is_shifted, shifted_timestamp).otherwise(F.col(timestamp_col)),
    )

    prefix_window = _cumulative_window(_slice_window(keys).orderBy(timestamp_col))
    suffix_window = _cumulative_window(
        _slice_window(keys).orderBy(desc(timestamp_col), desc("_echo"))
    )
    window_cols = {_IS_SLICE_END_COLUMN: count_if(~is_shifted).over(suffix_window) == 1}
    for name, combiner in combiners.items():
        window_cols[f"_head_{name}"] = combiner.over_rows(
            when(~is_shifted, F.col(name))
        ).over(prefix_window)
        window_cols[f"_tail_{name}"] = combiner.over_rows(
            when(is_shifted, F.col(name))
        ).over(suffix_window)
    per_slice = (
        slice_by_time(duplicated, timestamp_col, width)
        .withColumns(window_cols)
        .filter(~is_shifted)
    )

    slice_totals = per_slice.withColumns(
        {name: F.col(f"_head_{name}") for name in combiners}
    )
    with_preceding = _aggregate_preceding_slices(
        slice_totals, keys, combiners, 1 - span // width
    )
    aggregates = (
        combiner.over_columns(
            F.col(f"_tail_{name}"), F.col(name), F.col(f"_head_{name}")
        ).alias(name)
        for name, combiner in combiners.items()
    )
    return with_preceding.select(*keys, timestamp_col, *aggregates)


def find_consecutive_runs(
    sliced: DataFrame, keys: Sequence[str], order: str, value_col: str
) -> DataFrame:
    """Return one row per run of consecutive equal values within a key (gaps and islands).

    Comparison is null-safe. ``first`` and ``last`` are the run's bounds, ``length`` is its row
    count, and ``following`` is the start of the next run, or null for the last run.
    """

    def merge_runs(
        runs: DataFrame, partition_key: Column, can_merge: Column
    ) -> DataFrame:
        window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy("first")
        has_previous = row_number().over(window) > 1
        matches_previous = has_previous & lag(value_col).over(window).eqNullSafe(
            F.col(value_col)
        )
        flagged = runs.withColumn(_SLICE_COLUMN, partition_key).withColumns(
            {
                "_opens": ~(can_merge & matches_previous),
                "following": coalesce("following", lead("first").over(window)),
            }
        )
        numbered = flagged.withColumn(
            "_run", count_if("_opens").over(_cumulative_window(window))
        )
        return numbered.groupBy(*keys, _SLICE_COLUMN, "_run", value_col).agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
            max_by("following", "first").alias("following"),
        )

    single_row_runs = sliced.select(
        *keys,
        _SLICE_COLUMN,
        value_col,
        F.col(order).alias("first"),
        F.col(order).alias("last"),
        lit(1).alias("length"),
        lit(None).alias("following"),
    )
    slice_runs = merge_runs(single_row_runs, F.col(_SLICE_COLUMN), lit(True))
    is_slice_start = F.col("_run") == 1
    is_boundary = is_slice_start | F.col("following").isNull()
    return merge_runs(slice_runs, _lane(is_boundary), is_slice_start).drop(
        _SLICE_COLUMN, "_run"
    )


def _slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, _SLICE_COLUMN)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _lane(is_boundary: Column) -> Column:
    """Return a partition key that groups boundary rows together and the other rows by slice."""
    return when(~is_boundary, F.col(_SLICE_COLUMN))


def _aggregate_preceding_slices(
    rows: DataFrame,
    keys: Sequence[str],
    combiners: Mapping[str, Combiner],
    start_offset: int,
) -> DataFrame:
    """Replace each column in ``combiners`` with its aggregate over the preceding slices.

    The frame runs from ``start_offset`` through the previous slice. Each slice's total is read
    from its last row, and the result is propagated to every row in the slice.
    """
    if start_offset == 0:
        return rows.withColumns(dict.fromkeys(combiners, lit(None)))
    is_slice_end = F.col(_IS_SLICE_END_COLUMN)
    preceding_window = (
        Window.partitionBy(*keys, "_lane")
        .orderBy(_SLICE_COLUMN)
        .rangeBetween(start_offset, -1)
    )
    aggregated = rows.withColumn("_lane", _lane(is_slice_end)).withColumns(
        {
            name: combiner.over_rows(F.col(name)).over(preceding_window)
            for name, combiner in combiners.items()
        }
    )
    return aggregated.withColumns(
        {name: F.max(name).over(_slice_window(keys)) for name in combiners}
    )
