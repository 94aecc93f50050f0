"""Unit tests for column functions. Malformed inputs are synthetic."""

from datetime import date
from math import inf, nan

import pytest
from pyspark.sql.functions import col, size

from clearwell.functions import json_values, lists, measures, text, times
from clearwell.functions.expressions import string_array_literal
from tests.compare import collect_sorted_rows
from tests.samples import parse_utc


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to values, preserving input order."""

    def evaluate(function, values, data_type="string"):
        df = spark.createDataFrame(
            list(enumerate(values)), f"place int, value {data_type}"
        )
        return [
            result
            for _, result in collect_sorted_rows(
                df.select("place", function(col("value")))
            )
        ]

    return evaluate


def test_iso_timestamp_parsing_is_independent_of_session_time_zone(apply):
    cases = {
        "2026-05-11T13:59:00Z": "2026-05-11T13:59",
        "2026-05-11T15:59:00+02:00": "2026-05-11T13:59",
        "2026-05-11T10:29:00-03:30": "2026-05-11T13:59",
        "2026-05-11T13:59:00": "2026-05-11T13:59",
        "2026-05-11T23:30:00+23:30": "2026-05-11T00:00",
        "2026-05-11": "2026-05-11T00:00",
        "2024-02-29T00:00:00.25": "2024-02-29T00:00:00.250",
        "1969-12-31T23:59:59.9999999999Z": "1969-12-31T23:59:59.999999",
    }
    assert apply(times.parse_instant, cases) == [
        parse_utc(timestamp) for timestamp in cases.values()
    ]


def test_timestamp_validation_requires_strict_iso_format(apply):
    invalid = [
        "x",
        " ",
        "2026",
        "2026-5-1",
        "2026-02-30",
        "2026-05-11Z",
        "2026-05-11\n",
    ]
    invalid += ["2026-05-11 13:59:00", "2026-05-11T13:59", "2026-05-11T13:59:60"]
    invalid += [
        "2026-05-11T13:59:00+0200",
        "2026-05-11T13:59:00.Z",
        "ab-cd-ef-gh+xx:yy",
    ]
    assert (
        apply(times.is_invalid_instant, [*invalid, "", None])
        == [True] * 13 + [False] * 2
    )


def test_date_and_year_use_utc_before_and_after_epoch(apply):
    timestamps = [
        parse_utc("2023-12-31T23:59:59.999999"),
        parse_utc("1969-12-31T23:59:59.5"),
        None,
    ]
    dates = apply(times.utc_date, timestamps, "timestamp")
    assert dates == [date(2023, 12, 31), date(1969, 12, 31), None]
    assert apply(times.utc_year, timestamps, "timestamp") == [2023, 1969, None]


def test_nan_is_neither_finite_nor_infinite(apply):
    values = [3.5, None, nan, inf, -inf]
    assert apply(measures.finite_or_null, values, "double") == [
        3.5,
        None,
        None,
        None,
        None,
    ]
    assert apply(measures.is_infinite, values, "double") == [
        False,
        False,
        False,
        True,
        True,
    ]


def test_clean_text_trims_only_ascii_spaces(apply):
    cleaned = apply(text.clean_text, [" a b ", "  ", "\u00a0a\t", None])
    assert cleaned == ["a b", None, "\u00a0a\t", None]


def test_name_key_normalizes_case_accents_and_whitespace(apply):
    names = [
        "Régie  de l'Île",
        " RE\u0301GIE\u00a0DE\tL'ILE ",
        "\ufb01ltre",
        "\u00a0",
        None,
    ]
    assert apply(text.name_key, names) == [
        "REGIE DE L'ILE",
        "REGIE DE L'ILE",
        "FILTRE",
        "",
        None,
    ]


def test_number_parsing_accepts_decimal_comma_or_point(apply):
    limits = [">=180 et <=1050 µS/cm", "<= 0,1 µg/L", "< 2.5", None]
    assert apply(text.lower_bound, limits) == [180, None, None, None]
    assert apply(text.upper_bound, limits) == [1050, 0.1, None, None]
    flow_percentages = ["12,5 %", "40%", "40 % env.", "\N{ARABIC-INDIC DIGIT FOUR} %"]
    assert apply(text.percentage, flow_percentages) == [12.5, 40, None, None]
    assert apply(text.plain_number, [" -12,4 ", "3.", "<0,05", "1e3"]) == [
        -12.4,
        None,
        None,
        None,
    ]


def test_null_arrays_and_elements_are_treated_as_empty(apply):
    values = [[("a", None), None], [], None]
    data_type = "array<struct<x:string,y:string>>"
    assert apply(lambda value: lists.format_list(value, "xy"), values, data_type) == [
        "a|;|",
        "",
        "",
    ]
    assert apply(lists.list_length, values, data_type) == [2, 0, 0]


def test_array_literals_preserve_quotes_and_backslashes(apply):
    assert apply(lambda _: string_array_literal(["l'eau", "a\\b"]), [None]) == [
        ["l'eau", "a\\b"]
    ]


def test_parse_members_requires_exactly_one_valid_json_object(apply):
    invalid = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]}',
        '{"a":1,}',
        "{'a':1}",
    ]
    invalid += [
        '{"a":NaN}',
        '{"a":[1,x],"b":2}',
        '{"a":"\n"}',
        '[{"a":1}]',
        "null",
        "",
        None,
    ]
    payloads = [' {"a":1}\n', "{}", *invalid]
    sizes = apply(lambda value: size(json_values.parse_members(value)), payloads)
    assert sizes == [1, 0] + [None] * len(invalid)


def test_json_type_distinguishes_null_from_absent_and_strings_from_other_types(apply):
    cases = {
        '{"a":[]}': "array",
        '{"a":[1,{}]}': "array",
        '{"a":{}}': "object",
        '{"a":"[]"}': "string",
        '{"a":-1.5e3}': "number",
        '{"a":false}': "boolean",
        '{"a":null}': "null",
        '{"A":1}': "absent",
        '{"a":1,"b":{"c":1,"c":2},"a":"last"}': "string",
    }
    json_types = apply(
        lambda value: json_values.get_json_type(json_values.parse_members(value)["a"]),
        cases,
    )
    assert json_types == list(cases.values())
