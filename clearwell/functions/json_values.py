"""Strict JSON parsing that preserves each value's original JSON type.

``from_json`` with a typed schema loses information that validation needs: it drops unknown keys,
coerces numbers to strings and cannot distinguish a missing key from a null. Values are therefore
first parsed as variants, and objects as maps of their *members*.
"""

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    concat,
    element_at,
    expr,
    from_json,
    get,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    reverse,
    schema_of_variant,
    size,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from clearwell.functions.expressions import (
    ColumnOrName,
    as_column,
    let,
    string_array_literal,
)

MEMBERS_SCHEMA = "map<string,variant>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_OPENING_KEY = token_hex(8)
_CLOSING_KEY = token_hex(8)

# Maps the ``schema_of_variant`` names of non-numeric scalars to JSON type names.
_SCALAR_TYPE_MAP_SQL = "map('STRING', 'string', 'VOID', 'null', 'BOOLEAN', 'boolean')"


def parse_json_strict(text: ColumnOrName, schema: str) -> Column:
    """Parse text as ``schema``, returning null unless the entire input is one valid value.

    Spark stops reading after the first value and returns partial results for malformed ones, so the
    text is parsed as the only element of an array in a wrapper object. Input that closes the array
    to inject more JSON either adds a key to the wrapper or displaces one of two random sentinel
    keys.
    """
    prefix = f'{{"wrapper":{{"{_OPENING_KEY}":['
    suffix = f'],"{_CLOSING_KEY}":null}}}}'
    wrapped = concat(lit(prefix), as_column(text), lit(suffix))

    def extract_single_value(parsed: Column) -> Column:
        values = get(map_values(parsed["wrapper"]), 0)
        keys_match = map_keys(parsed["wrapper"]) == string_array_literal(
            [_OPENING_KEY, _CLOSING_KEY]
        )
        return when(
            keys_match & parsed["corrupt"].isNull() & (size(values) == 1), values[0]
        )

    wrapper_schema = f"wrapper map<string, array<{schema}>>, corrupt string"
    return let(
        from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), extract_single_value
    )


def parse_members(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map, or null for other text. Duplicate keys use the last value."""

    def deduplicate_keys(members: Column) -> Column:
        keys = array_distinct(map_keys(members))

        def get_last_value(key: Column) -> Column:
            position_from_end = array_position(reverse(map_keys(members)), key).cast(
                "int"
            )
            return element_at(map_values(members), -position_from_end)

        deduplicated = map_from_arrays(keys, transform(keys, get_last_value))
        return when(size(keys) < size(members), deduplicated).otherwise(members)

    return let(parse_json_strict(text, MEMBERS_SCHEMA), deduplicate_keys)


def get_json_type(value: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``array``, ``object``, ``null`` or ``absent``."""
    scalar_type = try_element_at(expr(_SCALAR_TYPE_MAP_SQL), schema_of_variant(value))
    # Detect containers with a shallow cast, since inferring their schema needs a full traversal.
    return (
        when(value.isNull(), "absent")
        .when(try_variant_get(value, "$", "array<struct<>>").isNotNull(), "array")
        .when(is_object(value), "object")
        .otherwise(coalesce(scalar_type, lit("number")))
    )


def is_object(value: Column) -> Column:
    return try_variant_get(value, "$", "struct<>").isNotNull()


def as_members(value: Column) -> Column:
    """Return the members of a JSON object, or null for any other value."""
    return try_variant_get(value, "$", MEMBERS_SCHEMA)


def as_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return try_variant_get(value, "$", "array<variant>")


def as_string(value: Column) -> Column:
    """Return the decoded text of a JSON string, or null for any other value."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other value, including quoted numbers."""
    return when(get_json_type(value) == "number", value.cast("double"))


def as_integer(value: Column) -> Column:
    """Return a JSON number written without a fraction as a long, or null for any other value."""
    return when(schema_of_variant(value) == "BIGINT", value.cast("long"))


def get_member(value: Column, key: str) -> Column:
    """Return a JSON object member, or null if the key is missing or the value is not an object."""
    return try_variant_get(value, f"$['{key}']", "variant")
