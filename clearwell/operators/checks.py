"""Data quality checks on a typed table. Failures are only reported unless explicitly enforced."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from types import UnionType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from clearwell.functions.measures import is_missing
from clearwell.operators.profile import duplicate_count


class CheckFailedError(RuntimeError):
    """Raised when an enforced check fails."""


@dataclass(frozen=True)
class Check:
    """A metric that must equal ``expected``, plus an optional condition that must also hold."""

    name: str
    observed: Column
    expected: int | Column | None = 0
    provided: Column | None = None

    def passed(self) -> Column:
        matches_expected = self.observed.eqNullSafe(self.expected)
        return (
            matches_expected
            if self.provided is None
            else matches_expected & self.provided
        )

    def report_line(self) -> Column:
        return struct(
            lit(self.name).alias("check_name"),
            self.observed.cast("long").alias("observed"),
            lit(self.expected).cast("long").alias("expected"),
            self.passed().alias("passed"),
        )


def run_checks(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``check_name``, ``observed``, ``expected`` and ``passed`` per group in one scan."""
    results = F.array(*(check.report_line() for check in checks))
    return df.groupBy(*by).agg(results.alias("lines")).select(*by, inline("lines"))


def enforce_checks(report: DataFrame, max_reported: int = 20) -> None:
    """Raise if any check in the report failed, listing up to ``max_reported`` failures."""
    failures = (
        report.filter(~col("passed"))
        .drop("passed")
        .orderBy("check_name")
        .take(max_reported)
    )
    if failures:
        raise CheckFailedError("; ".join(str(failure.asDict()) for failure in failures))


def row_count(expected: int | Column | None) -> Check:
    """Check that the row count equals ``expected``. A null ``expected`` always fails."""
    return Check("row_count", count("*"), expected)


def column_count(df: DataFrame, expected: int) -> Check:
    return Check("column_count", lit(len(df.columns)), expected)


def unique(*keys: str) -> Check:
    """Check that there are no duplicate keys. Null keys compare as equal."""
    return Check(f"unique({', '.join(keys)})", duplicate_count(*keys))


def not_null(field: StructField) -> Check:
    """Check that no value is null or NaN."""
    return Check(f"not_null({field.name})", count_if(is_missing(field)))


def check_constant(column: str, value: object) -> Check:
    """Check that all non-null values equal ``value`` and that there is at least one."""
    mismatch_count = count_if(col(column) != value)
    return Check(f"constant({column})", mismatch_count, provided=count(column) > 0)


def numeric(field: StructField) -> Check:
    """Check that the column has a numeric type. Missing and infinite values are allowed."""
    return _build_type_check("numeric", field, NumericType, nulls_fail=False)


def timestamp(field: StructField) -> Check:
    """Check that every value is a non-null timestamp."""
    return _build_type_check(
        "timestamp", field, TimestampType | TimestampNTZType, nulls_fail=True
    )


def array(field: StructField) -> Check:
    """Check that every value is a non-null array. Empty arrays are allowed."""
    return _build_type_check("array", field, ArrayType, nulls_fail=True)


def rule(name: str, condition: Column) -> Check:
    """Check that no row violates ``condition``. As in a SQL constraint, a null result passes."""
    return Check(name, count_if(~condition))


def find_unaccepted_values(
    df: DataFrame, accepted_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``column_name``, ``value`` and ``n_rows`` for each unaccepted non-null value."""
    unaccepted_exprs = [
        when(~col(name).isin(*values), col(name)).alias(name)
        for name, values in accepted_values.items()
    ]
    unpivoted = df.unpivot([], unaccepted_exprs, "column_name", "value").filter(
        "value IS NOT NULL"
    )
    return unpivoted.groupBy("column_name", "value").agg(count("*").alias("n_rows"))


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the non-null keys of ``child_df`` missing from ``parent_df``, with their ``n_rows``.

    Both sides are reduced to distinct keys first, so a hot key cannot skew the join.
    """
    key_counts = (
        child_df.dropna(subset=keys).groupBy(*keys).agg(count("*").alias("n_rows"))
    )
    return key_counts.join(parent_df.select(*keys).distinct(), list(keys), "left_anti")


def find_conflicting_values(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return each key and ``column_name`` with multiple distinct non-null values (``n_values``)."""

    def cast_to_string(name: str) -> Column:
        # Distinct timestamps can format identically when DST ends, so compare epoch microseconds.
        is_timestamp = isinstance(df.schema[name].dataType, TimestampType)
        return (
            (unix_micros(name) if is_timestamp else col(name))
            .cast("string")
            .alias(name)
        )

    distinct_df = df.filter(col(key).isNotNull()).select(key, *columns).distinct()
    values_df = distinct_df.select(key, *map(cast_to_string, columns))
    values_df = values_df.unpivot(key, list(columns), "column_name", "value")
    counts = values_df.groupBy(key, "column_name").agg(
        count_distinct("value").alias("n_values")
    )
    return counts.filter(col("n_values") > 1)


def _build_type_check(
    type_name: str,
    field: StructField,
    expected_type: type | UnionType,
    nulls_fail: bool,
) -> Check:
    has_expected_type = lit(isinstance(field.dataType, expected_type))
    is_invalid = when(is_missing(field), nulls_fail).otherwise(~has_expected_type)
    return Check(
        f"{type_name}({field.name})", count_if(is_invalid), provided=has_expected_type
    )
