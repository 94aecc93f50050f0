"""Conform a typed table to an explicit schema, matching top-level and nested fields by name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from clearwell.functions.times import parse_instant


class SchemaMismatchError(ValueError):
    """Raised when a table has a field that is not in the schema or has an incompatible type."""


def conform(
    df: DataFrame, schema: StructType, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``passthrough_columns`` followed by exactly the fields of ``schema``.

    Missing fields are filled with null, null array columns become empty and ISO-8601 strings are
    parsed as timestamps. Data is never dropped silently: an unknown field raises immediately, and
    an invalid date fails the job that reads it.
    """
    source_schema = StructType(
        [field for field in df.schema if field.name not in passthrough_columns]
    )
    return df.withColumns(get_conformed_columns(source_schema, schema)).select(
        *passthrough_columns, *schema.names
    )


def get_conformed_columns(
    source_schema: StructType, target_schema: StructType
) -> dict[str, Column]:
    """Return the columns to add or replace so that ``source_schema`` matches ``target_schema``."""
    _reject_unknown_fields(source_schema, target_schema, "")
    conformed_columns = {}
    for field in target_schema:
        is_array = isinstance(field.dataType, ArrayType)
        if field.name not in source_schema.names:
            value = lit(None).cast(field.dataType)
        elif is_array or source_schema[field.name].dataType != field.dataType:
            source_type = source_schema[field.name].dataType
            value = _convert(col(field.name), source_type, field.dataType, field.name)
        else:
            continue
        conformed_columns[field.name] = coalesce(value, array()) if is_array else value
    return conformed_columns


def require_types(df: DataFrame, schema: StructType, columns: Sequence[str]) -> None:
    """Raise unless the normalized types of ``columns`` match those declared in ``schema``."""
    actual_types = {field.name: field.dataType for field in df.schema}
    for name in columns:
        actual = actual_types.get(name, NullType())
        expected = schema[name].dataType
        if _normalize_type_name(actual) != _normalize_type_name(expected):
            raise SchemaMismatchError(
                f"{name} is {_normalize_type_name(actual)}, not {_normalize_type_name(expected)}"
            )


def _convert(value: Column, source: DataType, target: DataType, path: str) -> Column:
    if source.simpleString() == target.simpleString():
        return value
    match source, target:
        case (NullType(), _) | (NumericType(), DoubleType()):
            return value.cast(target)
        case TimestampNTZType(), TimestampType():
            return concat(value.cast("string"), lit("Z")).cast(target)
        case StringType(), TimestampType():
            error = raise_error(concat(lit(f"{path} is not ISO-8601: "), value))
            return when(value != "", coalesce(parse_instant(value), error))
        case ArrayType(elementType=source_element), ArrayType(
            elementType=target_element
        ):
            return transform(
                value, lambda x: _convert(x, source_element, target_element, path)
            )
        case StructType(), StructType():
            return when(
                value.isNotNull(), _convert_struct_fields(value, source, target, path)
            )
    raise SchemaMismatchError(
        f"{path} is {source.simpleString()}, not {target.simpleString()}"
    )


def _convert_struct_fields(
    value: Column, source: StructType, target: StructType, path: str
) -> Column:
    _reject_unknown_fields(source, target, f"{path}.")

    def convert_field(name: str) -> Column:
        if name not in source.names:
            return lit(None).cast(target[name].dataType)
        return _convert(
            value[name], source[name].dataType, target[name].dataType, f"{path}.{name}"
        )

    return struct(*(convert_field(name).alias(name) for name in target.names))


def _reject_unknown_fields(source: StructType, target: StructType, prefix: str) -> None:
    unknown_fields = [
        prefix + name for name in source.names if name not in target.names
    ]
    if unknown_fields:
        raise SchemaMismatchError(
            f"fields outside the schema: {', '.join(unknown_fields)}"
        )


def _normalize_type_name(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"array of {_normalize_type_name(data_type.elementType)}"
    name = data_type.typeName()
    return {"float": "double", "timestamp_ntz": "timestamp", "void": "absent"}.get(
        name, name
    )
