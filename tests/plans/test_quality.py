"""Tests for reports with no reference SQL, and for the physical plans of the main reports."""

import re
from math import nan

import pytest

from clearwell import catalog
from clearwell.operators import profile
from clearwell.operators.conform import SchemaMismatchError
from clearwell.plans.quality import queries, stored
from clearwell.storage.scratch import materialize
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.samples import (
    batch,
    make_delivery,
    create_dataframe,
    record,
    result,
    parse_utc,
    make_stream_records,
    write_table,
)


def test_table_with_string_dates_fails_validation(spark):
    with pytest.raises(SchemaMismatchError, match="date_prelevement is string"):
        stored.validate_load(create_dataframe(spark, "narrow_results", []))


def test_table_checks_report_expected_failures(spark, tmp_path):
    valid_records = [record("A1"), record("A2")]
    mixed_commune_records = [record("A1"), record("B1", code_commune="B")]
    tables = {
        "raw_results": [
            result("A1"),
            result("A2"),
            result("A1", code_commune="B", reseaux=None),
        ],
        "result_feed": [make_delivery(1, 0, date_prelevement=None)],
        "narrow_results": [{"date_prelevement": "2018-01-01", "reseaux": []}],
        "record_batches": [batch(1, 2), batch(2, 3, day=1)],
        "wire_records": make_stream_records(
            {1: valid_records, 2: [*mixed_commune_records, "cut short"]}
        ),
    }
    for name, rows in tables.items():
        write_table(tmp_path / f"{name}.parquet", name, rows)
    report = collect_sorted_rows(queries.table_checks(spark, str(tmp_path)))
    assert len(report) == 23
    assert [row[:-1] for row in report if not row[-1]] == [
        ("batch", "constant(code_commune)", 1, 0),
        ("batch", "row_count", 2, 3),
        ("narrow_results", "column_count", 7, 32),
        ("narrow_results", "timestamp(date_prelevement)", 1, 0),
        ("raw_results", "array(reseaux)", 1, 0),
        ("raw_results", "unique(reference_analyse)", 1, 0),
        ("result_feed", "column_count", 34, 32),
        ("result_feed", "timestamp(date_prelevement)", 1, 0),
    ]
    batch_checks_df = queries.table_checks(spark, str(tmp_path), batch=1).filter(
        "dataset = 'batch'"
    )
    assert collect_sorted_rows(batch_checks_df, "passed") == [(True,)] * 8


@pytest.mark.parametrize("limit", [0, profile.BROADCAST_KEY_BYTES])
def test_counts_distinct_versions_without_shuffling_text_columns(
    spark, settings, monkeypatch, limit
):
    monkeypatch.setattr(profile, "BROADCAST_KEY_BYTES", limit)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    equal_versions = [{"resultat_numerique": zero} for zero in (0.0, -0.0)]
    distinct_versions = [{"resultat_numerique": measure} for measure in (None, nan)]
    distinct_versions += [
        {"reseaux": entries} for entries in (None, [], [None], [{}], [{"code": ""}])
    ]
    distinct_versions += [
        {},
        {"nom_moa": ""},
        {"date_prelevement": parse_utc("2025-03-04T05:06:07.000001")},
    ]
    df = create_dataframe(
        spark,
        "raw_results",
        [result(**overrides) for overrides in (equal_versions + distinct_versions) * 2],
    )
    report_df = stored.find_duplicate_references(materialize(df))
    assert collect_sorted_rows(report_df) == [("A1", 23, 11, 1)]
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", get_physical_plan(report_df))
    assert shuffle_inputs and not any(
        "conclusion" in columns for columns in shuffle_inputs
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "filter_scope",
            r"PushedFilters: .*EqualTo\(code_commune,.*EqualTo\(code_parametre,",
        ),
        (
            "filter_period",
            r"PushedFilters: .*GreaterThanOrEqual\(date_prelevement.*LessThan",
        ),
        (
            "raw_summary",
            r"ReadSchema: struct<date_prelevement:timestamp,reference_analyse:string>",
        ),
        ("network_indicators", r"ReadSchema: .*reseaux:array<struct<code:string>>"),
        ("null_ranking", r"ReadSchema: .*reseaux:array<struct<code:string>>"),
        ("duplicate_keys", r"BroadcastHashJoin LeftSemi.*\n *:- Scan parquet"),
        ("preview_networks", r"TakeOrderedAndProject"),
        ("top_communes", r"row_number\(\), 10, Partial"),
    ],
)
def test_physical_plan_applies_pushdown(spark, folders, name, expected):
    assert re.search(
        expected,
        get_physical_plan(catalog.queries()[name](spark, folders["realistic"])),
    )


@pytest.mark.parametrize(
    "name",
    ["raw_quality_summary", "batch_quality_checks", "schema_drift", "field_census"],
)
def test_report_scans_large_table_once(spark, folders, name):
    plan = get_physical_plan(catalog.queries()[name](spark, folders["realistic"]))
    assert len(re.findall(r"Location: .*(raw_results|wire_records)", plan)) == 1


@pytest.mark.parametrize("name", ["unnest_networks", "concat_batches", "parse_utc"])
def test_narrow_transformations_do_not_shuffle(spark, folders, name):
    assert "Exchange" not in get_physical_plan(
        catalog.queries()[name](spark, folders["realistic"])
    )
