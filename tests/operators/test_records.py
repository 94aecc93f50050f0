"""Test JSON record validation and parsing. The corrupted payloads are synthetic."""

import json
import random
import re
from datetime import date, datetime

from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from clearwell.functions.json_patterns import (
    build_envelope_pattern,
    build_record_pattern,
)
from clearwell.operators.census import get_field_types
from clearwell.operators.records import validate_and_parse_records, rejection_reason
from clearwell.schema import FIELD_NAMES, RESULT_SCHEMA
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.samples import create_dataframe, page, record, parse_utc, make_stream_records


def get_rejection_reasons(spark, payloads, schema=RESULT_SCHEMA):
    records_df = create_dataframe(
        spark, "wire_records", make_stream_records({1: payloads})
    )
    return [
        reason
        for _, reason in collect_sorted_rows(
            records_df.select("record_id", rejection_reason(schema))
        )
    ]


def get_pattern_matches(spark, texts, pattern):
    records_df = create_dataframe(
        spark, "wire_records", make_stream_records({1: texts})
    )
    matches_df = records_df.select("record_id", col("payload").rlike(pattern))
    return [is_match for _, is_match in collect_sorted_rows(matches_df)]


def reference_rejection_reason(payload):
    try:
        parsed = json.loads(payload)
    except ValueError:
        return "malformed"
    if not isinstance(parsed, dict):
        return "not_object"
    entries = parsed["reseaux"] if isinstance(parsed.get("reseaux"), list) else []
    nested_fields = [
        item for entry in entries if isinstance(entry, dict) for item in entry.items()
    ]
    if set(parsed) - set(FIELD_NAMES) or {key for key, _ in nested_fields} - {
        "code",
        "nom",
        "debit",
    }:
        return "unknown_field"
    allowed_types = {"resultat_numerique": (int, float), "reseaux": (list,)}
    type_checks = [
        (value, allowed_types.get(key, (str,)))
        for key, value in [*parsed.items(), *nested_fields]
    ]
    type_checks += [(entry, (dict,)) for entry in entries]
    if any(
        value is not None and type(value) not in types for value, types in type_checks
    ):
        return "wrong_type"
    date_text = parsed.get("date_prelevement")
    return "bad_date" if date_text and not is_iso_timestamp(date_text) else None


def is_iso_timestamp(text):
    pattern = r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?"
    try:
        return bool(re.fullmatch(pattern, text) and datetime.fromisoformat(text))
    except ValueError:
        return False


def inject_typos(text, rng):
    """Return ``text`` with up to two random character insertions, deletions or substitutions."""
    for _ in range(rng.choice([1, 1, 2])):
        position = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", *'{}[],:"\\ \n01.e-'])
        text = text[:position] + replacement + text[position + rng.randrange(2) :]
    return text


SPARSE_PAYLOAD = (
    '{"code_parametre": "1\\u00e9", "resultat_numerique": -1.5, "nom_uge": null,'
    ' "date_prelevement": "2023-01-30T10:00:00.5+01:00", "reseaux": [{"code": "a"}, {}]}'
)


def test_returns_first_applicable_rejection_reason(spark):
    cases = [
        (None, "malformed"),
        ('{"code_commune": "4', "malformed"),
        ("null", "not_object"),
        ('"{}"', "not_object"),
        (record(extra=None, code_commune=1, date_prelevement="x"), "unknown_field"),
        (record(reseaux=[1, {"Code": "x"}]), "unknown_field"),
        (record(code_commune=1, date_prelevement="x"), "wrong_type"),
        (record(resultat_numerique="3.5"), "wrong_type"),
        (record(reseaux={"other": 1}), "wrong_type"),
        (record(reseaux=[{"debit": 35}]), "wrong_type"),
        (record(date_prelevement="2023-02-29"), "bad_date"),
        (record(date_prelevement="2024-02-29", reseaux=[None]), None),
        ({}, None),
    ]
    assert get_rejection_reasons(spark, [payload for payload, _ in cases]) == [
        reason for _, reason in cases
    ]


def test_rejection_reasons_match_reference_for_fuzzed_records(spark):
    rng = random.Random(1)
    payloads = [inject_typos(SPARSE_PAYLOAD, rng) for _ in range(6000)]
    actual = dict(zip(payloads, get_rejection_reasons(spark, payloads)))
    assert actual == {
        payload: reference_rejection_reason(payload) for payload in payloads
    }


def test_envelope_pattern_matches_only_pages_of_valid_records(spark):
    rng = random.Random(2)
    valid_body = f'{{"count": 2, "data": [{SPARSE_PAYLOAD}, {{}}], "next": null}}'
    bodies = [
        valid_body,
        page([record()] * 2000),
        *(inject_typos(valid_body, rng) for _ in range(4000)),
    ]
    matches = get_pattern_matches(
        spark, bodies, build_envelope_pattern("data", RESULT_SCHEMA)
    )
    assert matches[:2] == [True, True]
    for body in (body for body, is_match in zip(bodies, matches) if is_match):
        assert not any(
            reference_rejection_reason(json.dumps(element))
            for element in json.loads(body)["data"]
        )


def test_skipped_fields_must_still_be_valid_json(spark):
    rng = random.Random(3)
    payloads = [SPARSE_PAYLOAD[:end] for end in range(len(SPARSE_PAYLOAD))]
    payloads += [inject_typos(SPARSE_PAYLOAD, rng) for _ in range(4000)]
    rows = make_stream_records({1: payloads})
    field_types_df = get_field_types(
        create_dataframe(spark, "wire_records", rows), ["nom_uge"], keep=["record_id"]
    )
    parse_errors = ("malformed", "not_object")
    assert collect_sorted_rows(field_types_df, "record_id") == [
        (row["record_id"],)
        for row in rows
        if reference_rejection_reason(row["payload"]) not in parse_errors
    ]


def test_record_pattern_matches_exactly_the_dates_of_non_leap_year(spark):
    days = [f"2023-{month:02}-{day:02}" for month in range(14) for day in range(33)]
    matches = get_pattern_matches(
        spark,
        [{"date_prelevement": day} for day in days],
        build_record_pattern(RESULT_SCHEMA),
    )
    start_ordinal = date(2023, 1, 1).toordinal()
    assert [day for day, is_match in zip(days, matches) if is_match] == [
        date.fromordinal(start_ordinal + offset).isoformat() for offset in range(365)
    ]


def test_very_long_string_is_not_truncated(spark):
    conclusion = 'une "ligne"\n' * 50_000
    payload = {"conclusion_conformite_prelevement": conclusion}
    records_df = create_dataframe(
        spark, "wire_records", make_stream_records({1: [payload]})
    )
    parsed_df = validate_and_parse_records(records_df, RESULT_SCHEMA, [])
    assert collect_sorted_rows(
        parsed_df, "reason", "conclusion_conformite_prelevement"
    ) == [(None, conclusion)]


def test_fills_missing_fields_and_retains_rejected_payloads(spark):
    sparse_record = {
        "code_commune": "01004",
        "resultat_numerique": 3,
        "date_prelevement": "2026-05-11",
    }
    records_df = create_dataframe(
        spark, "wire_records", make_stream_records({1: [sparse_record, "[1, 2"]})
    )
    parsed_df = validate_and_parse_records(records_df, RESULT_SCHEMA, ["record_id"])
    assert (
        parsed_df.select(*FIELD_NAMES).schema.simpleString()
        == RESULT_SCHEMA.simpleString()
    )
    assert collect_sorted_rows(
        parsed_df, "record_id", "payload", *sparse_record, "reseaux"
    ) == [
        (1, None, "01004", 3.0, parse_utc("2026-05-11"), []),
        (2, "[1, 2", None, None, None, []),
    ]
    assert "Exchange" not in get_physical_plan(parsed_df)


def test_validates_records_against_custom_schema(spark):
    schema = StructType().add("open", "boolean").add("since", "timestamp")
    payloads = [
        {"open": True},
        {"since": "", "open": False},
        {"open": "yes"},
        {"since": "May"},
    ]
    assert get_rejection_reasons(spark, payloads, schema) == [
        None,
        None,
        "wrong_type",
        "bad_date",
    ]
