"""Tests for incremental jobs with repeated, partial and out-of-order input. Invalid records are synthetic."""

import re

import pytest
from clearwell.plans.ingestion.loads import RAW_TABLE, replace_results
from clearwell.plans.refresh import indicators, scopes
from clearwell.schema import RESULT_SCHEMA
from tests.compare import collect_sorted_rows
from tests.samples import (
    batch,
    make_delivery,
    create_dataframe,
    record,
    result,
    parse_utc,
    make_stream_records,
)


def test_scope_is_reloaded_only_from_latest_usable_batch(spark, warehouse):
    existing_rows = [result("stale"), result("elsewhere", code_commune="B")]
    replace_results(create_dataframe(spark, "raw_results", existing_rows), warehouse)
    batches_df = create_dataframe(
        spark, "record_batches", [batch(1, 2), batch(2, 2, day=1), batch(3, 0, "B")]
    )
    payloads = {
        1: [record("fresh"), record("foreign", code_commune="B")],
        2: [record(), "{"],
    }
    records_df = create_dataframe(spark, "wire_records", make_stream_records(payloads))
    for _ in range(2):
        with warehouse.transaction() as txn:
            scopes.reload_scopes(batches_df, records_df, txn, RAW_TABLE)
    assert warehouse.table(RAW_TABLE).schema == RESULT_SCHEMA
    reloaded_df = warehouse.snapshot().with_lineage(RAW_TABLE)
    assert collect_sorted_rows(reloaded_df, "reference_analyse", "batch_id") == [
        ("elsewhere", None),
        ("fresh", 1),
    ]
    unusable_df = warehouse.table(scopes.UNUSABLE_BATCHES)
    assert collect_sorted_rows(unusable_df, "batch_id", "n_records", "n_bad") == [
        (2, 2, 1),
        (3, 0, 0),
    ]


def test_corrections_lower_maximum_and_remove_empty_groups(spark, warehouse):
    def make_reading(year, measure):
        return {
            "date_prelevement": parse_utc(f"{year}-06-01"),
            "resultat_numerique": measure,
        }

    def collect_indicators(df):
        return collect_sorted_rows(df, "annee", "n_readings", "value_max")

    existing_rows = [
        ("A1", 2020, 90.0),
        ("A2", 2020, 1.0),
        ("A3", 2021, 5.0),
        ("A4", 2019, 7.0),
    ]
    results_df = create_dataframe(
        spark,
        "raw_results",
        [result(key, **make_reading(*rest)) for key, *rest in existing_rows],
    )
    indicators.rebuild_indicators(results_df, warehouse)

    first_updates = [
        make_delivery(1, 0, "A1", **make_reading(2020, 9.0)),
        make_delivery(2, 0, "A3", **make_reading(2022, 5.0)),
    ]
    refreshed_df = indicators.refresh(
        results_df, create_dataframe(spark, "result_feed", first_updates), warehouse
    )
    assert collect_indicators(refreshed_df) == [
        (2019, 1, 7.0),
        (2020, 2, 9.0),
        (2022, 1, 5.0),
    ]

    second_updates = [make_delivery(3, 1, "A3", **make_reading(2023, 6.0))]
    full_feed_df, incremental_feed_df = (
        create_dataframe(spark, "result_feed", rows)
        for rows in (first_updates + second_updates, second_updates)
    )
    refreshed_df = indicators.refresh(results_df, incremental_feed_df, warehouse)
    assert collect_indicators(refreshed_df) == [
        (2019, 1, 7.0),
        (2020, 2, 9.0),
        (2023, 1, 6.0),
    ]

    version = warehouse.snapshot().version
    indicators.refresh(results_df, full_feed_df, warehouse)
    assert warehouse.snapshot().version == version
