"""Predicates and helpers for measures that may be null, NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from clearwell.functions.expressions import ColumnOrName, as_column, is_true, quoted

_INFINITY = float("inf")


def is_missing(field: StructField) -> Column:
    """Return true for null or NaN. Empty strings, empty arrays and infinities are not missing."""
    column_ref = quoted(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return expr(f"{column_ref} IS NULL OR isnan({column_ref})")
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, StructType
    ):
        # Checking one nested field is equivalent to checking the array, and prunes the others.
        column_ref += "." + quoted(field.dataType.elementType.names[0])
    return expr(f"{column_ref} IS NULL")


def is_infinite(measure: ColumnOrName) -> Column:
    """Return true for positive or negative infinity, otherwise false."""
    return is_true(F.abs(measure) == _INFINITY)


def is_finite(measure: ColumnOrName) -> Column:
    """Return true for finite numbers. Spark orders NaN above infinity, so NaN is excluded too."""
    measure = as_column(measure)
    return (measure > -_INFINITY) & (measure < _INFINITY)


def finite_or_null(measure: ColumnOrName) -> Column:
    return when(is_finite(measure), as_column(measure))


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Round near-zero values to zero, so the sign of floating-point noise has no effect."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)
