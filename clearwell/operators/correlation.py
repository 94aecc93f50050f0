"""Pearson correlations between sparse variables, using pairwise-complete observations."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from clearwell.operators.joins import join_skewed
from clearwell.storage.scratch import materialize

_SUMS = ("x", "y", "xx", "yy", "xy")
_MOMENTS = (*_SUMS, "min_x", "max_x", "min_y", "max_y")
_MOMENT_SCHEMA = "id_a long, id_b long, n long, " + ", ".join(
    f"{name} double" for name in _MOMENTS
)

# Maximum number of cells in each observations-by-variables matrix that a task builds.
_MATRIX_CELLS = 8_000_000


def pairwise_correlations(
    df: DataFrame,
    observation_key: str,
    variable_keys: Sequence[str],
    value_column: str,
    min_shared: int,
) -> DataFrame:
    """Return one row per unordered pair of variables sharing at least ``min_shared`` observations.

    ``a`` and ``b`` are structs of ``variable_keys``, ``n`` counts the shared observations and
    ``correlation`` is null if either variable is constant over them. If a variable has multiple
    values in one observation, the maximum is used.

    Observations are never exploded into one row per pair. Tasks compute partial sums over batches
    of observations with matrix products, and Spark aggregates those sums.
    """
    variable_stats = df.groupBy(*variable_keys).agg(
        count("*").alias("_rows"),
        percentile_approx(value_column, 0.5, 100).alias("_centre"),
    )
    eligible_variables = variable_stats.filter(col("_rows") >= min_shared)
    variables = materialize(
        eligible_variables.withColumn("id", monotonically_increasing_id())
    )

    # Centre values on the approximate median, since sums of squares lose precision far from zero.
    cells = join_skewed(df, variables, variable_keys).groupBy(observation_key, "id")
    cells = cells.agg(F.max(col(value_column) - col("_centre")).alias("value"))
    vectors = cells.groupBy(observation_key).agg(
        collect_list(struct("id", "value")).alias("cells")
    )
    moments = vectors.select("cells").mapInArrow(_compute_batch_moments, _MOMENT_SCHEMA)
    totals = moments.groupBy("id_a", "id_b").agg(
        *(F.sum(name).alias(name) for name in ("n", *_SUMS)),
        ((F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))).alias(
            "varies"
        ),
    )

    def co_moment(first: str, second: str) -> Column:
        return col(first + second) - col(first) * col(second) / col("n")

    denominator = sqrt(co_moment("x", "x")) * sqrt(co_moment("y", "y"))
    pairs = totals.filter(col("n") >= min_shared).withColumn(
        "correlation", when(col("varies"), try_divide(co_moment("x", "y"), denominator))
    )
    for side in ("a", "b"):
        lookup = variables.select(
            col("id").alias(f"id_{side}"), struct(*variable_keys).alias(side)
        )
        pairs = pairs.join(lookup, f"id_{side}")
    return pairs.select("a", "b", "n", "correlation")


def _compute_batch_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, matrix in _iter_matrices(batch.column("cells")):
            moment_batches = [
                _compute_pair_moments(col_index, ids, matrix)
                for col_index in range(len(ids) - 1)
            ]
            if moment_batches:
                yield pa.concat_batches(moment_batches)


def _iter_matrices(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield variable ids and observation matrices in bounded chunks. Missing values are NaN."""
    cells = vectors.flatten()
    ids, col_indices = np.unique(cells.field("id").to_numpy(), return_inverse=True)
    if len(vectors) > 1 and len(vectors) * len(ids) > _MATRIX_CELLS:
        midpoint = len(vectors) // 2
        yield from _iter_matrices(vectors[:midpoint])
        yield from _iter_matrices(vectors[midpoint:])
        return
    matrix = np.full((len(vectors), len(ids)), np.nan)
    row_indices = np.repeat(np.arange(len(vectors)), vectors.value_lengths().to_numpy())
    matrix[row_indices, col_indices] = cells.field("value").to_numpy()
    yield ids, matrix


def _compute_pair_moments(
    col_index: int, ids: np.ndarray, matrix: np.ndarray
) -> pa.RecordBatch:
    """Compute the moments of one variable with each later one over their shared observations."""
    observed = matrix[~np.isnan(matrix[:, col_index]), col_index:]
    has_overlap = ~np.isnan(observed[:, 1:]).all(axis=0)
    x = observed[:, 0]
    other_values = observed[:, 1:][:, has_overlap]
    shared_mask = ~np.isnan(other_values)
    y = np.where(shared_mask, other_values, 0.0)
    masked_x = np.where(shared_mask, x[:, None], np.nan)
    return pa.record_batch(
        {
            "id_a": np.full(has_overlap.sum(), ids[col_index]),
            "id_b": ids[col_index + 1 :][has_overlap],
            "n": shared_mask.sum(axis=0),
            "x": x @ shared_mask,
            "y": y.sum(axis=0),
            "xx": (x * x) @ shared_mask,
            "yy": (y * y).sum(axis=0),
            "xy": x @ y,
            "min_x": np.nanmin(masked_x, axis=0),
            "max_x": np.nanmax(masked_x, axis=0),
            "min_y": np.nanmin(other_values, axis=0),
            "max_y": np.nanmax(other_values, axis=0),
        }
    )
