"""Validate JSON records against an explicit schema and parse them into typed rows.

These operators expect one record per row, with its JSON text in ``payload``. Types are never
coerced: a quoted number is invalid in a numeric field, and an unquoted number is invalid in a
string field. Missing keys and nulls are allowed at any depth.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    exists,
    from_json,
    lit,
    map_filter,
    map_keys,
    size,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from clearwell.functions.expressions import any_of, is_true, let, string_array_literal
from clearwell.functions.json_patterns import build_record_pattern
from clearwell.functions.json_values import (
    as_elements,
    as_members,
    as_string,
    get_json_type,
    parse_members,
    parse_json_strict,
)
from clearwell.functions.times import is_invalid_instant
from clearwell.operators.conform import get_conformed_columns
from clearwell.operators.rows import with_computed_column

_JSON_TYPES = {
    StringType: "string",
    TimestampType: "string",
    DoubleType: "number",
    BooleanType: "boolean",
    ArrayType: "array",
}


def with_members(records: DataFrame, json_col: str = "payload") -> DataFrame:
    """Add a ``members`` map, which is null unless ``json_col`` is a well-formed JSON object."""
    return with_computed_column(records, "members", parse_members(json_col))


def rejection_reason(schema: StructType, members: Column | None = None) -> Column:
    """Return the first validation error for a record, or null if it is valid.

    Checks run in order: ``malformed``, ``not_object``, ``unknown_field``, ``wrong_type``,
    ``bad_date``. Only records that miss the regex fast path are parsed. Pass ``members`` to reuse
    an already parsed map.
    """
    is_json = parse_json_strict("payload", "variant").isNotNull()
    parse_error = when(is_json, "not_object").otherwise("malformed")

    def validate(parsed: Column) -> Column:
        return when(parsed.isNull(), parse_error).otherwise(
            _schema_violation_reason(parsed, schema)
        )

    matches_pattern = is_true(col("payload").rlike(build_record_pattern(schema)))
    members = parse_members("payload") if members is None else members
    return when(~matches_pattern, let(members, validate))


def is_unloadable(members: Column, schema: StructType) -> Column:
    """Return true if ``members`` is null or violates the schema."""
    return let(
        members,
        lambda parsed: parsed.isNull()
        | _schema_violation_reason(parsed, schema).isNotNull(),
    )


def to_wire_schema(schema: StructType) -> StructType:
    """Return ``schema`` as serialized in JSON, with top-level timestamp fields as strings."""
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if field.dataType == TimestampType()
                else field
            )
            for field in schema
        ]
    )


def parse_records(
    records: DataFrame, schema: StructType, keep_cols: Sequence[str]
) -> DataFrame:
    """Parse already validated records, returning ``keep_cols`` and the typed fields."""
    return _parse_typed_fields(records, col("payload"), schema, keep_cols)


def validate_and_parse_records(
    records: DataFrame,
    schema: StructType,
    keep_cols: Sequence[str],
    members: Column | None = None,
) -> DataFrame:
    """Return ``keep_cols`` plus the typed fields if valid, or ``reason`` and ``payload`` if not."""
    reason = rejection_reason(schema, members)
    is_valid = col("reason").isNull()
    validated = with_computed_column(records, "reason", reason).select(
        *keep_cols,
        "reason",
        when(is_valid, col("payload")).alias("_loadable"),
        when(~is_valid, col("payload")).alias("payload"),
    )
    return _parse_typed_fields(
        validated, col("_loadable"), schema, [*keep_cols, "reason", "payload"]
    )


def unknown_keys(members: Column, schema: StructType) -> Column:
    """Return the record keys that are not in the schema."""
    return array_except(map_keys(members), string_array_literal(schema.names))


def missing_keys(members: Column, schema: StructType) -> Column:
    """Return the schema fields that are missing from the record."""
    return array_except(string_array_literal(schema.names), map_keys(members))


def type_mismatch_keys(members: Column, schema: StructType) -> Column:
    """Return the keys whose values have the wrong JSON type. Unknown keys should hold strings."""
    expected_types = {
        field.name: _expected_json_type(field.dataType) for field in schema
    }
    non_string_types = {
        name: json_type
        for name, json_type in expected_types.items()
        if json_type != "string"
    }

    def is_type_mismatch(key: Column, value: Column) -> Column:
        type_cases = (
            when(key == name, json_type) for name, json_type in non_string_types.items()
        )
        return ~get_json_type(value).isin(
            coalesce(*type_cases, lit("string")), lit("null")
        )

    return map_keys(map_filter(members, is_type_mismatch))


def _parse_typed_fields(
    records: DataFrame, payload: Column, schema: StructType, keep_cols: Sequence[str]
) -> DataFrame:
    wire_schema = to_wire_schema(schema)
    parsed = with_computed_column(records, "_fields", from_json(payload, wire_schema))
    return parsed.select(*keep_cols, "_fields.*").withColumns(
        get_conformed_columns(wire_schema, schema)
    )


def _schema_violation_reason(members: Column, schema: StructType) -> Column:
    timestamp_fields = [
        field.name for field in schema if isinstance(field.dataType, TimestampType)
    ]
    has_bad_date = any_of(
        let(as_string(members[name]), is_invalid_instant) for name in timestamp_fields
    )
    return (
        when(_has_unknown_key(members, schema), "unknown_field")
        .when(_has_wrong_type(members, schema), "wrong_type")
        .when(has_bad_date, "bad_date")
    )


def _has_unknown_key(members: Column, schema: StructType) -> Column:
    def check_elements(elements: Column, element_schema: StructType) -> Column:
        return exists(
            elements,
            lambda element: _has_unknown_key(as_members(element), element_schema),
        )

    nested_checks = [
        check_elements(*nested_array)
        for nested_array in _iter_nested_arrays(members, schema)
    ]
    return any_of([size(unknown_keys(members, schema)) > 0, *nested_checks])


def _has_wrong_type(members: Column, schema: StructType) -> Column:
    def check_elements(elements: Column, element_schema: StructType) -> Column:
        def is_type_mismatch(element: Column) -> Column:
            is_non_object = ~get_json_type(element).isin("object", "null")
            return is_non_object | _has_wrong_type(as_members(element), element_schema)

        return exists(elements, is_type_mismatch)

    nested_checks = [
        check_elements(*nested_array)
        for nested_array in _iter_nested_arrays(members, schema)
    ]
    return any_of([size(type_mismatch_keys(members, schema)) > 0, *nested_checks])


def _iter_nested_arrays(
    members: Column, schema: StructType
) -> Iterator[tuple[Column, StructType]]:
    for field in schema:
        if isinstance(field.dataType, ArrayType):
            yield as_elements(members[field.name]), field.dataType.elementType


def _expected_json_type(data_type: DataType) -> str:
    is_array = isinstance(data_type, ArrayType)
    if type(data_type) not in _JSON_TYPES or (
        is_array and not isinstance(data_type.elementType, StructType)
    ):
        raise TypeError(f"records cannot be checked against {data_type.simpleString()}")
    return _JSON_TYPES[type(data_type)]
