"""Regular expressions for fast-path validation of JSON against a schema.

Nearly all records have known keys in schema order, and a single match validates such a record
several times faster than checking its values. The patterns can only accept: a record that does not
match, such as one with reordered keys or a leap day, may still be valid and needs full validation.
"""

import re

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructType,
    TimestampType,
)

from clearwell.functions.times import ISO_TIME

# Every repetition is possessive, so matching takes linear time and constant stack space.
_SPACE = r"[ \t\r\n]*+"
_UNESCAPED = r'[^"\\\x00-\x1f]*+'
_STRING = rf'"{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]{0,99}+)(?:\.[0-9]{1,99}+)?+(?:[eE][+-]?[0-9]{1,2}+)?+"
_DAY_OF_ANY_YEAR = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"

_SCALARS = {
    StringType: _STRING,
    DoubleType: _NUMBER,
    BooleanType: "true|false",
    TimestampType: rf'"(?:[0-9]{{4}}-(?:{_DAY_OF_ANY_YEAR})(?:{ISO_TIME})?+)?+"',
}


def build_record_pattern(schema: StructType) -> str:
    """Build a regex that fully matches a JSON record conforming to ``schema``."""
    return rf"\A{_SPACE}{_value(schema)}{_SPACE}\z"


def build_envelope_pattern(key: str, schema: StructType) -> str:
    """Build a regex for an object with a record array under ``key`` and otherwise only scalars."""
    scalar_member = (
        rf"{_STRING}{_SPACE}:{_SPACE}(?:{_STRING}|{_NUMBER}|true|false|null)"
    )
    scalars = rf"(?:{scalar_member}{_build_separator_pattern('}')})*+"
    records = _build_member_pattern(key, _value(ArrayType(schema)))
    return rf"\A{_SPACE}\{{{_SPACE}{scalars}{records}{scalars}\}}{_SPACE}\z"


def _value(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        members = (
            _build_member_pattern(field.name, f"{_value(field.dataType)}|null")
            for field in data_type
        )
        return rf"\{{{_SPACE}{''.join(f'(?:{member})?+' for member in members)}\}}"
    if isinstance(data_type, ArrayType):
        return rf"\[{_SPACE}(?:(?:{_value(data_type.elementType)}){_build_separator_pattern(']')})*+\]"
    return _SCALARS[type(data_type)]


def _build_member_pattern(key: str, value_pattern: str) -> str:
    return rf'"{re.escape(key)}"{_SPACE}:{_SPACE}(?:{value_pattern}){_build_separator_pattern("}")}'


def _build_separator_pattern(closing_bracket: str) -> str:
    """Build a regex for a non-trailing comma or the end of the container."""
    return rf"{_SPACE}(?:,{_SPACE}(?!\{closing_bracket})|(?=\{closing_bracket}))"
