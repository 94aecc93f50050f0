"""Helpers for composing column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, expr, lit, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once, no matter how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if any condition is true, otherwise false."""
    return is_true(reduce(or_, conditions, lit(False)))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null, in a form that supports Parquet predicate pushdown."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal in one JVM call; ``lit`` makes several per element."""
    return expr(f"array({', '.join(map(text_literal, values))})")


def text_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted(name: str) -> str:
    """Escape and quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
