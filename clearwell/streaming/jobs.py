"""Streaming jobs that maintain tables from pages, deliveries and records.

Rows can arrive months late and must not be dropped, so no watermarks are used. Streaming state is
used only where it stays small: one row per day or per batch. Operations that would need state for
every delivery use a table lookup instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, some, when
from pyspark.sql.streaming import StreamingQuery

from clearwell.functions.json_values import as_members
from clearwell.functions.measures import is_infinite, is_missing
from clearwell.functions.times import utc_date
from clearwell.operators.profile import time_span
from clearwell.operators.records import validate_and_parse_records
from clearwell.operators.rows import where_in
from clearwell.plans.common import is_failure
from clearwell.plans.ingestion.pages import (
    REJECTED_RESPONSE_COLUMNS,
    parse_pages,
    explode_page_elements,
)
from clearwell.plans.refresh.feed import merge_feed
from clearwell.schema import (
    BACTERIOLOGICAL_VERDICT,
    CHEMICAL_VERDICT,
    COMMUNE,
    FIELD_NAMES,
    MEASURE,
    NETWORKS,
    REFERENCE,
    RESULT_SCHEMA,
    SAMPLE,
    SAMPLED_AT,
)
from clearwell.sources.tables import ensure_parallelism
from clearwell.storage.warehouse import Transaction, Warehouse
from clearwell.streaming import sink

STREAMED_RESULTS = "streamed_results"
REJECTED_ELEMENTS = "rejected_elements"
UNUSABLE_RESPONSES = "unusable_responses"
LANDED_DELIVERIES = "landed_deliveries"
CURRENT_RESULTS = "current_results"
DAILY_QUALITY = "daily_quality"
ALARMING_DELIVERIES = "alarming_deliveries"
CONFORMITY_ALERTS = "conformity_alerts"
BATCH_COMPLETION = "batch_completion"


def ingest_pages(
    pages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Parse and append each page's records on arrival, without waiting for the full extract."""
    id_columns = ("response_id", "pos", "extract_id")
    columns_by_table = {
        STREAMED_RESULTS: (*id_columns, *FIELD_NAMES),
        REJECTED_ELEMENTS: (*id_columns, "reason", "payload"),
        UNUSABLE_RESPONSES: REJECTED_RESPONSE_COLUMNS,
    }
    route = (
        when(isnotnull("fault"), UNUSABLE_RESPONSES)
        .when(isnotnull("reason"), REJECTED_ELEMENTS)
        .otherwise(STREAMED_RESULTS)
    )

    def append_batch(batch_df: DataFrame, txn: Transaction) -> None:
        parsed_df = parse_pages(ensure_parallelism(batch_df, "response_id"))
        elements_df = explode_page_elements(parsed_df, usable=isnotnull("data"))
        passthrough_columns = [*REJECTED_RESPONSE_COLUMNS, "pos"]
        validated_df = validate_and_parse_records(
            elements_df, RESULT_SCHEMA, passthrough_columns, as_members(col("element"))
        )
        txn.append_routed(validated_df, route, columns_by_table)

    return sink.start(pages, warehouse, STREAMED_RESULTS, append_batch, every)


def land_deliveries(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append deliveries deduplicated by ``delivery_id``, however late the duplicates arrive."""

    def append_batch(batch_df: DataFrame, txn: Transaction) -> None:
        _append_new_deliveries(batch_df, txn, LANDED_DELIVERIES)

    return sink.start(feed, warehouse, LANDED_DELIVERIES, append_batch, every)


def upsert_results(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest delivery of each analysis, regardless of arrival order."""

    def merge_batch(batch_df: DataFrame, txn: Transaction) -> None:
        merge_feed(batch_df, txn, CURRENT_RESULTS)

    return sink.start(feed, warehouse, CURRENT_RESULTS, merge_batch, every)


def watch_daily_quality(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain data quality metrics by receipt date. Late rows update their own date's metrics."""
    metrics_df = feed.groupBy(utc_date("received_at").alias("received_on")).agg(
        count("*").alias("n_rows"),
        count_if(isnull(REFERENCE)).alias("n_null_references"),
        count_if(isnull(SAMPLED_AT)).alias("n_null_dates"),
        count_if(is_missing(RESULT_SCHEMA[NETWORKS])).alias("n_null_lists"),
        count_if(is_missing(RESULT_SCHEMA[MEASURE])).alias("n_missing"),
        count_if(is_infinite(MEASURE)).alias("n_infinite"),
        *time_span(SAMPLED_AT),
    )
    return _start_upsert_stream(
        metrics_df, warehouse, DAILY_QUALITY, "received_on", every
    )


def raise_alerts(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain one alert per sample ever reported as failing. Alerts are never retracted."""
    bact_failed = is_failure(BACTERIOLOGICAL_VERDICT)
    chem_failed = is_failure(CHEMICAL_VERDICT)
    failures_df = feed.filter(isnotnull(SAMPLE) & (bact_failed | chem_failed)).select(
        "delivery_id",
        "received_at",
        SAMPLE,
        COMMUNE,
        bact_failed.alias("bact"),
        chem_failed.alias("pc"),
    )

    def update_alerts(batch_df: DataFrame, txn: Transaction) -> None:
        new_df = _append_new_deliveries(batch_df, txn, ALARMING_DELIVERIES)
        affected_df = where_in(txn.table(ALARMING_DELIVERIES), new_df.select(SAMPLE))
        alerts_df = affected_df.groupBy(SAMPLE).agg(
            F.min("received_at").alias("first_received_at"),
            F.min(COMMUNE).alias(COMMUNE),
            some("bact").alias("bact"),
            some("pc").alias("pc"),
            count("*").alias("n_deliveries"),
        )
        txn.upsert(CONFORMITY_ALERTS, alerts_df, [SAMPLE])

    return sink.start(failures_df, warehouse, CONFORMITY_ALERTS, update_alerts, every)


def track_completion(
    batches: DataFrame,
    records: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Track received versus expected record counts per batch, regardless of arrival order.

    The streams are unioned and aggregated because a join would keep every record in state.
    """
    expected_df = batches.select("batch_id", "expected_rows")
    received_df = records.select("batch_id", "record_id")
    counts_df = (
        expected_df.unionByName(received_df, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            F.max("expected_rows").alias("expected_rows"),
            count("record_id").alias("n_received"),
        )
    )
    expected = col("expected_rows")
    received = col("n_received")
    status = (
        when(expected.isNull(), "unknown")
        .when(received < expected, "waiting")
        .when(received > expected, "surplus")
        .otherwise("complete")
    )
    status_df = counts_df.withColumn("state", status)
    return _start_upsert_stream(
        status_df, warehouse, BATCH_COMPLETION, "batch_id", every
    )


def _append_new_deliveries(
    deliveries_df: DataFrame, txn: Transaction, table: str
) -> DataFrame:
    """Deduplicate deliveries, then append and return those not already in the table."""
    new_df = deliveries_df.dropDuplicates(["delivery_id"])
    if table in txn:
        # IDs mostly increase over time, so this range filter skips most of the existing files.
        min_id, max_id = deliveries_df.agg(
            F.min("delivery_id"), F.max("delivery_id")
        ).first()
        existing_df = txn.table(table).filter(
            col("delivery_id").between(min_id, max_id)
        )
        new_df = new_df.join(existing_df, "delivery_id", "left_anti")
    return txn.append(table, new_df)


def _start_upsert_stream(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    key: str,
    every: str | None,
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.upsert(table, batch_df, [key])

    return sink.start(aggregated_df, warehouse, table, upsert_batch, every)
