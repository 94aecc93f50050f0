"""Exact profiling of a typed table: row counts, duplicates, missing values and ranges.

A value is missing if it is null or NaN. Aggregate expressions can be combined in one ``agg`` call
so that a report needs only a single scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    map_from_arrays,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
)
from pyspark.sql.types import DoubleType, FloatType, StructField, TimestampType

from clearwell.functions.expressions import string_array_literal
from clearwell.functions.measures import finite_or_null, is_infinite, is_missing
from clearwell.operators.rows import sort_and_number_rows
from clearwell.storage.scratch import materialize

# Maximum total size of the duplicate keys to broadcast, in bytes.
BROADCAST_KEY_BYTES = 32 << 20


def duplicate_count(*keys: str) -> Column:
    """Return an aggregate counting rows beyond the first per key. Null keys compare as equal."""
    if len(keys) > 1:
        return F.count("*") - count_distinct(struct(*keys))
    # This form shares a shuffle with a plain distinct count of the same key.
    has_null = (F.count("*") > F.count(keys[0])).cast("long")
    return F.count("*") - count_distinct(keys[0]) - has_null


def count_missing_cells(rows: DataFrame) -> Column:
    """Return an aggregate counting missing values across all top-level columns."""
    missing_per_row = sum(is_missing(field).cast("long") for field in rows.schema)
    return coalesce(F.sum(missing_per_row), lit(0))


def time_span(timestamp_column: str) -> list[Column]:
    """Return the ``date_min`` and ``date_max`` aggregates."""
    return [
        F.min(timestamp_column).alias("date_min"),
        F.max(timestamp_column).alias("date_max"),
    ]


def time_coverage(timestamp_column: str) -> list[Column]:
    """Return the ``n_null_dates``, ``date_min`` and ``date_max`` aggregates."""
    return [
        count_if(isnull(timestamp_column)).alias("n_null_dates"),
        *time_span(timestamp_column),
    ]


def shape(rows: DataFrame) -> list[Column]:
    """Return the ``n_rows`` and ``n_columns`` aggregates."""
    n_columns = lit(len(rows.columns)).cast("long")
    return [F.count("*").alias("n_rows"), n_columns.alias("n_columns")]


def null_counts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows``, ``n_missing`` and the all-column total per group and ``column_name``."""
    missing_counts = array(*(count_if(is_missing(field)) for field in rows.schema))
    counts = rows.groupBy(*by).agg(
        F.count("*").alias("n_rows"), missing_counts.alias("_missing")
    )
    missing_by_column = map_from_arrays(string_array_literal(rows.columns), "_missing")
    exploded = counts.select(
        "*", explode(missing_by_column).alias("column_name", "n_missing")
    )
    total = aggregate("_missing", lit(0).cast("long"), lambda acc, count: acc + count)
    return exploded.select(
        *by, "column_name", "n_rows", "n_missing", total.alias("n_missing_total")
    )


def null_ranking(rows: DataFrame) -> DataFrame:
    """Return the columns with missing values and their ``position`` by descending missing count."""
    missing_counts = null_counts(rows).filter(col("n_missing") > 0)
    ranked = sort_and_number_rows(
        missing_counts, [-col("n_missing"), col("column_name")]
    )
    return ranked.select("column_name", "position", "n_missing", "n_missing_total")


def get_distinct_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct non-null ``value`` per ``column_name``. Columns must share a type."""
    unpivoted = rows.unpivot([], list(columns), "column_name", "value")
    return unpivoted.filter(col("value").isNotNull()).distinct()


def profile_numeric_column(
    rows: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return missing, infinite and negative counts and the range of finite values per group."""
    finite_value = finite_or_null(column)
    return rows.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        count_if(is_missing(rows.schema[column])).alias("n_missing"),
        count_if(is_infinite(column)).alias("n_infinite"),
        count_if(finite_value < 0).alias("n_negative"),
        F.min(finite_value).alias("value_min"),
        F.max(finite_value).alias("value_max"),
    )


def find_duplicate_key_versions(
    rows: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``keys``, ``keep`` and ``n_copies`` for each distinct row with a duplicate key.

    Rows are compared by hash to avoid shuffling wide rows. If the duplicate keys are small enough
    to broadcast, only their rows are hashed.
    """
    duplicate_keys = materialize(
        rows.groupBy(*keys).count().filter(col("count") > 1).select(*keys)
    )
    n_bytes = (
        duplicate_keys.agg(F.sum(octet_length(to_json(struct(*keys))))).first()[0] or 0
    )

    def filter_by_keys(keys_df: DataFrame, df: DataFrame) -> DataFrame:
        return df.join(
            keys_df, [df[key].eqNullSafe(keys_df[key]) for key in keys], "left_semi"
        )

    def count_by_version(df: DataFrame) -> DataFrame:
        counts = df.groupBy(*keys, *keep, row_digest(df)).agg(
            F.count("*").alias("n_copies")
        )
        return counts.select(*keys, *keep, "n_copies")

    if n_bytes <= BROADCAST_KEY_BYTES:
        return count_by_version(filter_by_keys(broadcast(duplicate_keys), df=rows))
    return filter_by_keys(duplicate_keys, df=count_by_version(rows))


def row_digest(rows: DataFrame) -> Column:
    """Return the SHA-256 of each row as JSON. Null, NaN and empty values hash differently."""

    def normalize_field(field: StructField) -> Column:
        # JSON would reduce timestamps to millisecond precision and distinguish 0.0 from -0.0.
        if isinstance(field.dataType, TimestampType):
            return unix_micros(field.name)
        is_float = isinstance(field.dataType, DoubleType | FloatType)
        return col(field.name) + 0.0 if is_float else col(field.name)

    row_json = to_json(
        struct(*(normalize_field(field).alias(field.name) for field in rows.schema))
    )
    return unhex(sha2(row_json, 256)).alias("digest")
