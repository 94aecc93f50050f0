"""Test streaming queries with out-of-order input, crashes around commits and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from clearwell import catalog
from clearwell.schema import FIELD_NAMES
from clearwell.sources.tables import stream_table
from clearwell.storage.warehouse import Warehouse
from clearwell.streaming import jobs, sink
from tests import samples
from tests.compare import assert_matches_sql, collect_sorted_rows

STREAMING_QUERIES = {
    name: query
    for name, query in catalog.queries().items()
    if name.startswith("stream_")
}


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    """Run each streaming query twice, adding input files backdated by 90 days between runs."""
    root = tmp_path_factory.mktemp("streams")
    tables = samples.generate_edge_case_tables(seed=11)
    for name in tables:
        random.Random(12).shuffle(tables[name])
    for part in range(2):
        for name in tables:
            file = root / f"{name}.parquet" / f"{part}.parquet"
            samples.write_table(file, name, tables[name][part::2])
            mtime = time.time() - part * 90 * 86_400
            os.utime(file, (mtime, mtime))
        with ThreadPoolExecutor() as pool:
            futures = {
                name: pool.submit(query, spark, str(root), str(root / name))
                for name, query in STREAMING_QUERIES.items()
            }
        results = {name: future.result() for name, future in futures.items()}
    return root, results


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_arrival_order_and_restarts_do_not_change_the_result(resumed, name):
    root, results = resumed
    assert_matches_sql(
        results[name].toArrow(), root, catalog.load_sql_definitions()[name]
    )


def test_page_stream_quarantines_invalid_responses_and_elements(spark, resumed):
    root, _ = resumed
    snapshot = Warehouse(spark, str(root / "stream_ingest_pages")).snapshot()
    assert set(FIELD_NAMES) < set(snapshot.table(jobs.STREAMED_RESULTS).columns)
    faults = collect_sorted_rows(
        snapshot.table(jobs.UNUSABLE_RESPONSES).select("fault").distinct()
    )
    assert faults == [("bad_body",), ("http_error",)]
    assert ("not_object", '"indisponible"') in collect_sorted_rows(
        snapshot.table(jobs.REJECTED_ELEMENTS), "reason", "payload"
    )


@pytest.mark.parametrize("crash", ["before commit", "after commit"])
def test_replayed_micro_batch_is_applied_exactly_once(
    spark, warehouse, tmp_path, crash
):
    class CrashingWarehouse(Warehouse):
        @contextmanager
        def transaction(self):
            with super().transaction() as txn:
                yield txn
                if crash == "before commit":
                    raise InterruptedError(crash)
            raise InterruptedError(crash)

    def write_input_file(part, payloads):
        file = tmp_path / "wire_records.parquet" / f"{part}.parquet"
        samples.write_table(file, "wire_records", samples.make_stream_records(payloads))

    def log_counts(target):
        counts_df = (
            stream_table(spark, str(tmp_path), "wire_records")
            .groupBy("batch_id")
            .count()
        )
        query = sink.start(
            counts_df, target, "log", lambda batch_df, txn: txn.append("log", batch_df)
        )
        query.awaitTermination()

    write_input_file(0, {1: ["{}", "{}"]})
    with pytest.raises(StreamingQueryException, match=crash):
        log_counts(CrashingWarehouse(spark, str(warehouse.root)))
    write_input_file(1, {1: ["{}"]})
    log_counts(warehouse)
    assert collect_sorted_rows(warehouse.table("log")) == [(1, 2), (1, 3)]


def test_concurrent_streams_share_warehouse_and_process_new_files(
    spark, warehouse, tmp_path
):
    def write_input_file(part, deliveries):
        staging_path = tmp_path / "result_feed.parquet" / f".{part}"
        samples.write_table(staging_path, "result_feed", deliveries)
        staging_path.rename(staging_path.with_name(f"{part}.parquet"))

    def make_nonconforming_delivery(delivery_id, day):
        overrides = {"code_prelevement": "S1", "conformite_limites_pc_prelevement": "N"}
        return samples.make_delivery(delivery_id, day, **overrides)

    write_input_file(0, [make_nonconforming_delivery(2, 5)])
    feed_df = stream_table(spark, str(tmp_path), "result_feed")
    start_functions = (jobs.land_deliveries, jobs.raise_alerts, jobs.upsert_results)
    active_queries = [
        start(feed_df, warehouse, every="200 milliseconds") for start in start_functions
    ]
    try:
        for query in active_queries:
            query.processAllAvailable()
        write_input_file(
            1,
            [
                make_nonconforming_delivery(2, 5),
                make_nonconforming_delivery(1, 0),
                samples.make_delivery(3, 9, code_prelevement="S1"),
            ],
        )
        for query in active_queries:
            query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    assert collect_sorted_rows(
        warehouse.table(jobs.LANDED_DELIVERIES), "delivery_id"
    ) == [(1,), (2,), (3,)]
    assert collect_sorted_rows(
        warehouse.table(jobs.CURRENT_RESULTS), "delivery_id"
    ) == [(3,)]
    assert collect_sorted_rows(warehouse.table(jobs.CONFORMITY_ALERTS)) == [
        ("S1", samples.parse_utc("2026-01-01"), "45234", False, True, 2)
    ]
