"""Aggregations that reduce each key to a single row.

These use aggregates rather than ranking window functions, so each task pre-aggregates before the
shuffle and a hot key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from clearwell.functions.text import clean_text


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's maximum row by ``order_by`` (nulls lowest), plus any ``aggregates``.

    The remaining columns break ties, so the result never depends on row order or partitioning.
    """
    tie_breakers = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *tie_breakers)).alias("_row"), *aggregates
    )
    aggregate_names = max_rows.columns[len(keys) + 1 :]
    return max_rows.select(*keys, "_row.*", *aggregate_names).select(
        *df.columns, *aggregate_names
    )


def latest_label(label_column: str, timestamp_column: str) -> Column:
    """Aggregate to the latest non-blank value (largest on ties). Null timestamps rank oldest."""
    text = clean_text(label_column)
    timestamped_label = when(
        text.isNotNull(), struct(timestamp_column, text.alias("text"))
    )
    return F.max(timestamped_label)["text"].alias(label_column)


def most_frequent(value_column: str, count_column: str) -> Column:
    """Aggregate to the non-null mode (smallest on ties). Expects one row per value."""
    sort_key = struct(
        (-col(count_column)).alias("rank"), col(value_column).alias("value")
    )
    return F.min(when(col(value_column).isNotNull(), sort_key))["value"]
