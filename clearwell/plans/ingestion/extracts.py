"""Follow extract pagination, log and reconcile the runs, and publish the successful extracts.

Response bodies are parsed map-side. Only a little metadata per page is shuffled to follow the
links and select the extracts, and only the selected pages are then parsed into typed rows.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    every,
    exists,
    from_json,
    inline,
    isnotnull,
    isnull,
    max_by,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from clearwell.functions.json_patterns import build_envelope_pattern
from clearwell.functions.json_values import as_members, as_string, get_member
from clearwell.operators.chains import follow_links
from clearwell.operators.conform import conform
from clearwell.operators.joins import join_skewed, where_id_in
from clearwell.operators.keyed import get_max_row_per_key
from clearwell.operators.records import is_unloadable, to_wire_schema
from clearwell.operators.rows import where_equal, where_in
from clearwell.plans.ingestion.loads import RAW_TABLE, describe_table
from clearwell.plans.ingestion.pages import parse_pages, explode_page_elements
from clearwell.plans.ingestion.review import apply_quality_gate
from clearwell.schema import COMMUNE, PARAMETER, REFERENCE, RESULT_SCHEMA, SCOPE_KEYS
from clearwell.storage.scratch import materialize, release
from clearwell.storage.warehouse import Warehouse

RUN_LOG = "ingest_receipts"

# Outcomes of an extract whose pages could not all be fetched.
FETCH_FAULTS = ("blank_scope", "no_response", "loop", "http_error", "bad_body")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Ingestion summary: counts per stage, selected extracts, and failed extracts with their reasons."""

    n_fetched: int
    n_rows: int
    n_columns: int
    n_stored: int
    chosen: DataFrame
    failures: DataFrame

    @property
    def published(self) -> bool:
        return self.n_rows > 0

    def __str__(self) -> str:
        if not self.published:
            return f"nothing was published; the table keeps its {self.n_stored} rows"
        return (
            f"fetched {self.n_fetched} records, built {self.n_rows} rows of "
            f"{self.n_columns} columns, stored {self.n_stored} rows"
        )


def follow_pagination(
    extracts: DataFrame, pages: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Return the responses reachable from each extract's ``first_url``, numbered by ``step``.

    Only the latest attempt per URL is used. An invalid response ends the traversal and is included
    as its last row. ``extra_columns`` are additional columns to select from the parsed pages.
    """
    attempts = parse_pages(pages).select(
        col("extract_id").alias("chain"),
        col("url").alias("node"),
        when(isnull("fault"), col("next_url")).alias("target"),
        "response_id",
        "fault",
        when(isnull("fault"), size("data")).cast("long").alias("n_records"),
        *extra_columns,
    )
    links = get_max_row_per_key(attempts, ["chain", "node"], ["response_id"])
    start_nodes = extracts.select(
        col("extract_id").alias("chain"), col("first_url").alias("start")
    )
    return follow_links(links, start_nodes).withColumnRenamed("chain", "extract_id")


def get_valid_pages(extracts: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each extract's valid pages, numbered in source order, even if a later page fails."""
    valid_pages = follow_pagination(extracts, pages).filter(isnull("fault"))
    return valid_pages.select(
        "extract_id",
        col("step").cast("int").alias("page_no"),
        "response_id",
        "n_records",
        isnotnull("target").alias("has_next"),
    )


def convert_to_batches(
    extracts: DataFrame, pages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Convert extracts to the batches and JSON records that the quality review expects.

    A batch holds the records of its extract's reachable pages. Its expected row count is the total
    reported by the first page.
    """
    return _convert_to_batches(
        extracts, pages, follow_pagination(extracts, pages, col("n_announced"))
    )


def log_extract_runs(
    extracts: DataFrame, pages: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert each extract's outcome, page count and record count into the run log."""
    with warehouse.transaction() as txn:
        run_summaries = _summarize_extract_runs(
            extracts, _follow_and_validate_pages(extracts, pages)
        )
        return txn.upsert(RUN_LOG, run_summaries, ["extract_id"])


def ingest(
    extracts: DataFrame,
    pages: DataFrame,
    warehouse: Warehouse,
    scopes: DataFrame | None = None,
    table: str = RAW_TABLE,
    require_all: bool = False,
    gate: bool = False,
) -> IngestReport:
    """Overwrite the table with the records of each scope's latest successful extract.

    ``scopes`` lists the commune and parameter codes to load and defaults to all extracted scopes.
    The table and the run log are committed atomically. The table is left unchanged if no extract
    succeeded or, with ``require_all``, if any scope would be missing from it.

    With ``gate``, an extract succeeds only if the exact records to be loaded pass every quality
    check. The check results are stored too, and the first failed check becomes the extract's outcome.
    """
    if scopes is not None:
        extracts = where_in(extracts, scopes.select(*SCOPE_KEYS))
        pages = where_id_in(pages, extracts, "extract_id")
    reachable_pages = materialize(_follow_and_validate_pages(extracts, pages))
    with warehouse.transaction() as txn:
        txn.declare(table, RESULT_SCHEMA)
        run_summaries = _summarize_extract_runs(extracts, reachable_pages)
        if gate:
            gate_results = apply_quality_gate(
                *_convert_to_batches(extracts, pages, reachable_pages), txn
            )
            failed_check = when(~col("outcome").isin(*FETCH_FAULTS), col("refusal"))
            checked_runs = run_summaries.join(gate_results, "extract_id")
            run_summaries = checked_runs.withColumn(
                "outcome", coalesce(failed_check, "outcome")
            ).drop("refusal")
        run_summaries = txn.upsert(RUN_LOG, run_summaries, ["extract_id"])
        latest_extracts = _get_latest_successful_extracts(run_summaries)
        totals = latest_extracts.agg(F.sum("n_fetched"), every(isnotnull("extract_id")))
        n_fetched, is_complete = totals.fillna(0).first()
        n_rows = 0
        if n_fetched and (is_complete or not require_all):
            selected_pages = join_skewed(
                reachable_pages,
                latest_extracts.select("extract_id"),
                ["extract_id"],
                "left_semi",
            )
            records = _parse_typed_records(
                where_id_in(pages, selected_pages, "response_id")
            )
            n_rows = txn.replace(table, records).count()
    release(reachable_pages)
    load_summary = describe_table(warehouse, table)
    failures = run_summaries.filter(col("outcome") != "ok")
    counts = (n_fetched, n_rows, load_summary.n_columns, load_summary.n_rows)
    report = IngestReport(
        *counts, latest_extracts.select("extract_id").dropna(), failures
    )
    _log.info("%s: %s", table, report)
    return report


def ingest_scope(
    extracts: DataFrame,
    pages: DataFrame,
    warehouse: Warehouse,
    commune: str,
    parameter: str,
    table: str = RAW_TABLE,
) -> IngestReport:
    """Overwrite the table with the latest successful extract for one commune and parameter."""
    scope_extracts = where_equal(extracts, {COMMUNE: commune, PARAMETER: parameter})
    return ingest(
        scope_extracts,
        where_id_in(pages, scope_extracts, "extract_id"),
        warehouse,
        table=table,
    )


def reconcile_counts(extracts: DataFrame, pages: DataFrame) -> DataFrame:
    """Compare the record count reported by each extract's first page with the total received.

    Pagination links are not followed, so orphaned and overlapping pages show up as a surplus.
    """
    references = transform(
        "data", lambda element: as_string(get_member(element, REFERENCE))
    )
    attempts = parse_pages(pages).select(
        "extract_id",
        "url",
        "response_id",
        when(isnotnull("data"), col("n_announced")).alias("n_announced"),
        references.alias("references"),
    )
    latest_attempts = get_max_row_per_key(
        attempts, ["extract_id", "url"], ["response_id"]
    )
    latest_attempts = join_skewed(
        latest_attempts, extracts.select("extract_id", "first_url"), ["extract_id"]
    )
    reported_count = when(col("url") == col("first_url"), col("n_announced"))
    records = latest_attempts.select(
        "extract_id",
        reported_count.alias("n_announced"),
        posexplode_outer("references"),
    )
    counts = records.groupBy("extract_id").agg(
        F.max("n_announced").alias("n_announced"),
        count("pos").alias("n_received"),
        count_distinct("col").alias("n_distinct"),
    )
    expected = col("n_announced")
    received = col("n_received")
    status = (
        when(expected.isNull(), "unknown")
        .when(received < expected, "short")
        .when(received > expected, "surplus")
        .otherwise("match")
    )
    all_extracts = extracts.select("extract_id").join(counts, "extract_id", "left")
    return all_extracts.fillna(0, ["n_received", "n_distinct"]).withColumn(
        "verdict", status
    )


def _follow_and_validate_pages(extracts: DataFrame, pages: DataFrame) -> DataFrame:
    matches_schema_pattern = col("body").rlike(
        build_envelope_pattern("data", RESULT_SCHEMA)
    )
    any_invalid = exists(
        "data", lambda element: is_unloadable(as_members(element), RESULT_SCHEMA)
    )
    has_bad_record = when(~matches_schema_pattern, any_invalid).alias("has_bad_record")
    return follow_pagination(extracts, pages, has_bad_record, col("n_announced"))


def _convert_to_batches(
    extracts: DataFrame, pages: DataFrame, reachable_pages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    valid_pages = reachable_pages.filter(isnull("fault"))
    expected_counts = valid_pages.filter(col("step") == 1).select(
        "extract_id", "n_announced"
    )
    batches = extracts.join(expected_counts, "extract_id", "left").select(
        col("extract_id").alias("batch_id"),
        *SCOPE_KEYS,
        col("n_announced").alias("expected_rows"),
    )
    parsed_pages = parse_pages(where_id_in(pages, valid_pages, "response_id"))
    records = explode_page_elements(parsed_pages, usable=isnull("fault"))
    return batches, records.select(col("extract_id").alias("batch_id"), "payload")


def _summarize_extract_runs(
    extracts: DataFrame, reachable_pages: DataFrame
) -> DataFrame:
    status_if_last_page = (
        when(isnotnull("fault"), col("fault"))
        .when(isnull("target"), "finished")
        .when(col("target_exists"), "loop")
    )
    pagination_stats = reachable_pages.groupBy("extract_id").agg(
        max_by(status_if_last_page, "step").alias("ending"),
        count("n_records").alias("n_pages"),
        F.sum("n_records").alias("n_fetched"),
        bool_or("has_bad_record").alias("has_bad_record"),
    )
    no_response_status = when(isnull("first_url"), "blank_scope").otherwise(
        "no_response"
    )
    pagination_status = coalesce("ending", no_response_status)
    outcome = (
        when(pagination_status != "finished", pagination_status)
        .when(col("n_fetched") == 0, "empty")
        .when(col("has_bad_record"), "bad_record")
        .otherwise("ok")
    )
    count_columns = ["n_pages", "n_fetched"]
    all_extracts = extracts.join(pagination_stats, "extract_id", "left").fillna(
        0, count_columns
    )
    run_summaries = all_extracts.withColumn("outcome", outcome)
    return run_summaries.select(
        "extract_id", *SCOPE_KEYS, "started_at", "outcome", *count_columns
    )


def _get_latest_successful_extracts(run_summaries: DataFrame) -> DataFrame:
    """Return each scope's latest successful extract, or a row of nulls if it has none."""
    successful_run = when(
        col("outcome") == "ok", struct("started_at", "extract_id", "n_fetched")
    )
    return (
        run_summaries.groupBy(*SCOPE_KEYS)
        .agg(F.max(successful_run).alias("latest"))
        .select("latest.*")
    )


def _parse_typed_records(pages: DataFrame) -> DataFrame:
    page = from_json(
        "body", f"data array<{to_wire_schema(RESULT_SCHEMA).simpleString()}>"
    )
    return conform(pages.select(inline(page["data"])), RESULT_SCHEMA)
