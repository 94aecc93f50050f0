"""Handle data skew with a single shuffle for regular keys and a multi-stage plan for hot keys."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from clearwell.functions.expressions import quoted
from clearwell.session import get_shuffle_partitions

Job = Callable[[DataFrame], DataFrame]

# Each sort and aggregation buffers its own copy of a task's rows. Together they use about 100 times
# the compressed size that Spark would use to choose the number of tasks.
ROWS_PER_TASK = 200_000

_SAMPLE_FRACTION = 0.01

# Keys with fewer sampled rows cannot be estimated reliably and are treated as small.
_MIN_SAMPLED_ROWS = 20

_MAX_HOT_KEYS = 20_000


def apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    transform: Job,
    hot_key_transform: Job | None = None,
) -> DataFrame:
    """Apply ``transform``, which must process each key independently, to all of ``df``.

    A skew-resistant transform aggregates in stages, with a shuffle at each stage. Spark skips those
    shuffles if the input is already partitioned by key, so regular keys are repartitioned first.
    Hot keys that would overload a task go directly to ``hot_key_transform``, which defaults to
    ``transform``. This routing affects only performance, never the result. For regular keys, the
    task count scales with the row count so that task size stays bounded.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    n_rows, key_sizes = _estimate_row_counts(df.selectExpr(f"{key_hash} AS key"))
    rows_per_task = min(n_rows / get_shuffle_partitions(df), ROWS_PER_TASK)
    hot_keys = [key for key, size in key_sizes.items() if size > rows_per_task / 4]
    if not hot_keys:
        return transform(_repartition_by_key(df, keys, n_rows))
    is_hot_key = expr(
        f"{key_hash} IN ({', '.join(f'{hot_key}L' for hot_key in hot_keys)})"
    )
    regular_result = transform(
        _repartition_by_key(df.filter(~is_hot_key), keys, n_rows)
    )
    return regular_result.unionByName(
        (hot_key_transform or transform)(df.filter(is_hot_key))
    )


def apply_per_key_distinct(
    df: DataFrame,
    keys: Sequence[str],
    transform: Job,
    hot_key_transform: Job | None = None,
) -> DataFrame:
    """Run ``apply_per_key`` on deduplicated rows.

    By default, Spark deduplicates map-side first, so each scan task buffers all the hot-key rows in
    its input partition. To avoid this, those rows are first repartitioned by all columns. Only
    heavily duplicated rows are still deduplicated map-side.
    """

    def process_hot_keys(subset: DataFrame) -> DataFrame:
        return (hot_key_transform or transform)(
            apply_per_key(subset, subset.columns, lambda rows: rows.distinct())
        )

    return apply_per_key(
        df, keys, lambda subset: transform(subset.distinct()), process_hot_keys
    )


def _estimate_row_counts(key_hashes: DataFrame) -> tuple[float, dict[int, float]]:
    """Estimate the total row count and the row counts of the largest keys from a sample."""
    counts = key_hashes.sample(_SAMPLE_FRACTION, seed=0).rollup("key").count()
    top_counts = counts.filter(col("count") >= _MIN_SAMPLED_ROWS).orderBy(desc("count"))
    sizes = {
        key: count / _SAMPLE_FRACTION
        for key, count in top_counts.take(_MAX_HOT_KEYS + 1)
    }
    return sizes.pop(None, 0), sizes


def _repartition_by_key(df: DataFrame, keys: Sequence[str], n_rows: float) -> DataFrame:
    """Repartition by key into bounded-size partitions, with an equal number per core."""
    if n_rows <= ROWS_PER_TASK:
        return df.repartition(*keys)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        ceil(n_rows / ROWS_PER_TASK / parallelism) * parallelism, *keys
    )
