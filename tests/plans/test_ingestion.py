"""Tests for the warehouse tables written by the loaders. Malformed pages and records are synthetic."""

import pytest
from pyspark.sql.functions import lit

from clearwell.operators.checks import CheckFailedError, unique
from clearwell.operators.conform import SchemaMismatchError
from clearwell.plans.ingestion import batches, extracts, loads, pages
from clearwell.schema import FIELD_NAMES, RESULT_SCHEMA
from clearwell.storage.warehouse import Transaction
from tests.compare import collect_sorted_rows
from tests.samples import (
    batch,
    extract,
    create_dataframe,
    page,
    record,
    make_responses,
    result,
    make_stream_records,
)


def references(warehouse, table=loads.RAW_TABLE):
    return [
        reference
        for (reference,) in collect_sorted_rows(
            warehouse.table(table), "reference_analyse"
        )
    ]


def make_landing_tables(spark, runs, *attempts):
    return create_dataframe(spark, "extract_runs", runs), create_dataframe(
        spark, "api_pages", make_responses(*attempts)
    )


def test_run_log_records_first_error_per_extract(spark, warehouse):
    valid_records = [record()]
    runs_df, responses_df = make_landing_tables(
        spark,
        [extract(extract_id) for extract_id in range(1, 9)],
        (1, "p1", 500, "retried below"),
        (1, "p1", 206, page(valid_records, "p2")),
        (1, "p2", 206, page([], "p3")),
        (1, "p3", 200, page(valid_records * 2, "")),
        (1, "stray", 200, page(["not a record"])),
        (2, "p1", 200, page([0], "p2")),
        (3, "p1", 200, page(valid_records, "p1")),
        (4, "p1", 200, page(valid_records)),
        (4, "p1", None, None),
        (5, "p1", 200, '{"data": []}'),
        (6, "p1", 200, page([])),
        (7, "p1", 200, page([*valid_records, "{}"])),
    )
    for _ in range(2):
        extracts.log_extract_runs(runs_df, responses_df, warehouse)
    run_log_df = warehouse.table(extracts.RUN_LOG)
    assert collect_sorted_rows(
        run_log_df, "extract_id", "outcome", "n_pages", "n_fetched"
    ) == [
        (1, "ok", 3, 3),
        (2, "no_response", 1, 1),
        (3, "loop", 1, 1),
        (4, "http_error", 0, 0),
        (5, "bad_body", 0, 0),
        (6, "empty", 1, 0),
        (7, "bad_record", 1, 2),
        (8, "no_response", 0, 0),
    ]


def test_ingestion_overwrites_table_unless_no_extract_succeeds(spark, warehouse):
    runs_df, responses_df = make_landing_tables(
        spark,
        [
            extract(1),
            extract(2, day=1),
            extract(3, day=2),
            extract(4, "B"),
            extract(5, "C"),
        ],
        (1, "p1", 200, page([record("superseded")])),
        (2, "p1", 200, page([record("A1", reseaux=None)] * 2)),
        (3, "p1", 200, page([record("cut short")], "p2")),
        (4, "p1", 200, page([record("B1")])),
        (5, "p1", 200, page([])),
    )
    report = extracts.ingest_scope(runs_df, responses_df, warehouse, "45234", "1340")
    assert (report.n_fetched, report.n_rows, report.n_columns, report.n_stored) == (
        2,
        2,
        32,
        2,
    )
    assert collect_sorted_rows(report.failures, "extract_id", "outcome") == [
        (3, "no_response")
    ]
    stored_df = warehouse.table(loads.RAW_TABLE)
    assert stored_df.schema == RESULT_SCHEMA
    assert (
        collect_sorted_rows(stored_df, "reference_analyse", "reseaux")
        == [("A1", [])] * 2
    )

    assert not extracts.ingest_scope(
        runs_df, responses_df, warehouse, "C", "1340"
    ).published
    assert references(warehouse) == ["A1", "A1"]

    other_runs_df = runs_df.filter("code_commune IN ('B', 'C')")
    assert not extracts.ingest(
        runs_df, responses_df, warehouse, other_runs_df, require_all=True
    ).published
    extracts.ingest(runs_df, responses_df, warehouse, other_runs_df)
    assert references(warehouse) == ["B1"]


def test_json_with_trailing_content_is_rejected(spark, warehouse):
    payloads = [
        '{"code_commune":"1"}],"x":[1',
        '{"code_commune":"1"}],"closed":true}',
        '{"code_commune":"1"}],"x":[{}',
        '{"code_commune":"1"}]}}',
        '{}]},"wrapper":{"values":[{"code_commune":"1"}',
        '{"code_commune":"1"},{}',
    ]
    typed_df = batches.load_records(
        create_dataframe(spark, "wire_records", make_stream_records({1: payloads})),
        warehouse,
    )
    assert typed_df.isEmpty()
    assert (
        collect_sorted_rows(warehouse.table(batches.QUARANTINED_RECORDS), "reason")
        == [("malformed",)] * 6
    )

    loads.replace_results(
        create_dataframe(spark, "raw_results", [result("kept")]), warehouse
    )
    body = (
        page([{"reference_analyse": "A"}], count=1)
        + '],"data":[{"reference_analyse":"B"}'
    )
    report = extracts.ingest(
        *make_landing_tables(spark, [extract(1)], (1, "p1", 200, body)), warehouse
    )
    assert collect_sorted_rows(report.failures, "outcome") == [("bad_body",)]
    assert references(warehouse) == ["kept"]


def test_empty_or_invalid_load_leaves_table_unchanged(spark, warehouse):
    df = create_dataframe(spark, "raw_results", [result("A1"), result("A2")])
    assert loads.replace_results(df, warehouse) == loads.LoadSummary(
        loads.RAW_TABLE, 1, 2, 32
    )
    with pytest.raises(loads.EmptyLoadError):
        loads.replace_results(df.limit(0), warehouse)
    with pytest.raises(SchemaMismatchError):
        loads.replace_results(df.withColumn("extra", lit(1)), warehouse)
    with pytest.raises(Exception, match="not ISO-8601"):
        loads.replace_results(df.withColumn("date_prelevement", lit("soon")), warehouse)
    with pytest.raises(CheckFailedError, match="unique"):
        loads.replace_results(
            df.union(df), warehouse, gate=[unique("reference_analyse")]
        )
    assert references(warehouse) == ["A1", "A2"]
    assert loads.replace_results(df.limit(0), warehouse, allow_empty=True).n_rows == 0


def test_rows_with_invalid_dates_are_quarantined_unchanged(spark, warehouse):
    dates = {"A1": "2018-01-01", "A2": "2018-13-41", "A3": ""}
    rows = [
        {"reference_analyse": key, "date_prelevement": date_str}
        for key, date_str in dates.items()
    ]
    loads.load_with_string_dates(
        create_dataframe(spark, "narrow_results", rows), warehouse, "older"
    )
    assert references(warehouse, "older") == ["A1", "A3"]
    assert collect_sorted_rows(
        warehouse.table(loads.INVALID_DATES), "date_prelevement"
    ) == [("2018-13-41",)]


def test_unpack_returns_json_elements_and_quarantines_failed_responses(
    spark, warehouse
):
    _, responses_df = make_landing_tables(
        spark,
        [],
        (1, "p1", 200, page([{"b": 1, "a": "é"}, "{}", None])),
        (1, "p2", 200, page([])),
        (1, "p3", 503, "busy"),
    )
    elements_df = pages.unpack(responses_df, warehouse)
    assert collect_sorted_rows(elements_df, "pos", "payload") == [
        (0, '{"b":1,"a":"é"}'),
        (1, '"{}"'),
        (2, "null"),
    ]
    rejected_df = warehouse.table(pages.REJECTED_RESPONSES)
    assert collect_sorted_rows(rejected_df, "url", "fault", "body") == [
        ("p3", "http_error", "busy")
    ]


def test_load_records_returns_typed_rows_and_quarantines_malformed_payloads(
    spark, warehouse
):
    records_df = create_dataframe(
        spark, "wire_records", make_stream_records({1: [record(), ' {"x']})
    )
    typed_df = batches.load_records(records_df, warehouse)
    assert typed_df.columns == ["record_id", "batch_id", *FIELD_NAMES]
    assert collect_sorted_rows(typed_df, "reseaux") == [([("N1", "BOURG", None)],)]
    assert collect_sorted_rows(warehouse.table(batches.QUARANTINED_RECORDS)) == [
        (2, 1, "malformed", ' {"x')
    ]


def test_loads_only_passing_batches_and_preserves_table_if_none_pass(spark, warehouse):
    out_of_scope = record(code_commune="B")
    payloads = {
        1: [record("A1"), record("A2")],
        2: [out_of_scope, out_of_scope],
        3: [record(), "0"],
    }
    batches_df = create_dataframe(
        spark, "record_batches", [batch(1, 2), batch(2, None), batch(3, 1)]
    )
    records_df = create_dataframe(spark, "wire_records", make_stream_records(payloads))
    for candidates_df in (batches_df, batches_df.filter("batch_id > 1")):
        batches.load_passing_batches(candidates_df, records_df, warehouse)
        assert references(warehouse, batches.CHECKED_RECORDS) == ["A1", "A2"]
    assert collect_sorted_rows(
        warehouse.table(batches.REJECTED_BATCHES), "batch_id", "failed_checks"
    ) == [
        (2, ["rows", "unique", "commune"]),
        (3, ["schema"]),
    ]


def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, warehouse, monkeypatch
):
    rows = make_stream_records(
        {1: [record(), "oops"], 2: [record()], 3: [record(), record()], 4: ["[]"]}
    )
    records_df = create_dataframe(spark, "wire_records", rows)

    def collect_totals():
        return collect_sorted_rows(
            batches.get_load_totals(warehouse), "batch_id", "n_stored", "n_rejected"
        )

    def fail_on_second_append(txn, table_name, df, original_append=Transaction.append):
        if table_name in txn:
            raise InterruptedError
        return original_append(txn, table_name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "append", fail_on_second_append)
        batches.load_new_batches(records_df, warehouse, commits=2)
    assert collect_totals() == [(1, 1, 1), (2, 1, 0)]

    assert batches.load_new_batches(records_df, warehouse, commits=1) == 1
    version = warehouse.snapshot().version
    assert batches.load_new_batches(records_df, warehouse) == 0
    assert warehouse.snapshot().version == version

    late_rows = make_stream_records({2: [record("late")]}, first_id=99)
    assert (
        batches.load_new_batches(
            create_dataframe(spark, "wire_records", rows + late_rows), warehouse
        )
        == 1
    )
    assert collect_totals() == [(1, 1, 1), (2, 2, 0), (3, 2, 0), (4, 0, 1)]
