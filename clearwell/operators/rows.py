"""Operators for filtering, flattening, sorting and unioning rows."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    explode,
    inline,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
)

from clearwell.functions.measures import is_missing
from clearwell.operators.joins import join_skewed


def with_computed_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column from an expensive expression, evaluating it only once per row.

    With a plain ``withColumn``, Catalyst inlines the expression into every filter that references
    the column. Wrapping it in a generator prevents this.
    """
    return df.withColumn(name, explode(array(expr)))


def where_equal(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Filter to rows that match all the given column values."""
    for name, value in values.items():
        df = df.filter(col(name) == value)
    return df


def where_in(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``. Duplicate keys do not duplicate rows."""
    return join_skewed(df, keys_df.distinct(), keys_df.columns, "left_semi").select(
        *df.columns
    )


def where_between(
    df: DataFrame, timestamp_col: str, start: datetime, end: datetime
) -> DataFrame:
    """Filter to rows from ``start`` (inclusive) to ``end`` (exclusive). Naive bounds are UTC."""
    start, end = (
        bound if bound.tzinfo else bound.replace(tzinfo=UTC) for bound in (start, end)
    )
    return df.filter((col(timestamp_col) >= start) & (col(timestamp_col) < end))


def where_present(df: DataFrame, column: str) -> DataFrame:
    """Filter to rows where ``column`` is neither null nor NaN."""
    return df.filter(~is_missing(df.schema[column]))


def unnest(
    df: DataFrame,
    array_col: str,
    keep_cols: Sequence[str],
    field_aliases: Mapping[str, str],
) -> DataFrame:
    """Explode an array of structs, returning ``keep_cols`` and the selected fields, aliased.

    Null and empty arrays produce no rows. Duplicate elements are preserved.
    """
    # Zip the selected fields instead of exploding the array so the scan can prune the other fields.
    zipped_fields = arrays_zip(
        *(col(array_col)[field].alias(alias) for field, alias in field_aliases.items())
    )
    return df.select(*keep_cols, inline(zipped_fields))


def take_ordered(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ascending order, nulls last, with a 1-based ``position``.

    Each task keeps only its local top N rows, which avoids a full sort and shuffle.
    """
    top_rows = df.orderBy(*(asc_nulls_last(name) for name in order_by)).limit(limit)
    nulls_last = [
        sort_key for name in order_by for sort_key in (isnull(name), col(name))
    ]
    return sort_and_number_rows(top_rows, nulls_last)


def sort_and_number_rows(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort rows and add a 1-based ``position``. The input must have a bounded row count."""
    sortable_row = struct(
        struct(*order_by).alias("order"), struct(*df.columns).alias("line")
    )
    ordered = df.agg(sort_array(collect_list(sortable_row)).alias("lines"))
    numbered = ordered.select(posexplode("lines.line"))
    return numbered.select((col("pos") + 1).alias("position"), "col.*")


def union_with_label(tables: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union tables by column name, keeping duplicates, with each table's key in ``label_col``."""
    labelled = [df.select(lit(key).alias(label_col), "*") for key, df in tables.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
