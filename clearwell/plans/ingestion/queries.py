"""Ingestion jobs that read from a directory of input tables.

``destination`` is the warehouse directory to write to. If omitted, the job writes to a temporary
warehouse that exists for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from clearwell.functions.times import parse_instant
from clearwell.operators.profile import shape
from clearwell.plans.common import n_networks, networks_text
from clearwell.plans.ingestion import batches, extracts, loads, pages, review
from clearwell.plans.quality.batches import profile_batches, evaluate_checks
from clearwell.schema import (
    DEFAULT_COMMUNE,
    DEFAULT_PARAMETER,
    FIELD_NAMES,
    MEASURE,
    REFERENCE,
    SAMPLE,
    SAMPLED_AT,
    SCALAR_FIELDS,
    SCOPE_KEYS,
)
from clearwell.sources.tables import (
    read_with_inferred_schema,
    read_table,
    ensure_parallelism,
)
from clearwell.storage.warehouse import Warehouse


def ingest_one_scope(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    commune: str = DEFAULT_COMMUNE,
    parameter: str = DEFAULT_PARAMETER,
) -> DataFrame:
    """Rebuild the raw table from the latest valid extract of one scope and return its rows."""
    warehouse = Warehouse(spark, destination)
    extracts.ingest_scope(
        *_read_landing_tables(spark, data_dir), warehouse, commune, parameter
    )
    return warehouse.table(loads.RAW_TABLE).select(*SCALAR_FIELDS, n_networks())


def ingest_all_scopes(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Rebuild the raw table from the latest valid extract of each scope and return its rows."""
    warehouse = Warehouse(spark, destination)
    extracts.ingest(*_read_landing_tables(spark, data_dir), warehouse)
    return warehouse.table(loads.RAW_TABLE).select(*SCALAR_FIELDS, n_networks())


def fetch_check_load(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Rebuild the raw table from extracts that pass the quality gate and report every outcome.

    An extract's outcome is ``loaded``, ``superseded`` (by a later extract of the same scope), or
    the name of the first check it failed.
    """
    warehouse, (runs_df, pages_df) = Warehouse(
        spark, destination
    ), _read_landing_tables(spark, data_dir)
    report = extracts.ingest(runs_df, pages_df, warehouse, gate=True)
    loaded_df = warehouse.table(review.REVIEW_SUMMARIES).join(
        report.chosen, "extract_id", "left_semi"
    )
    outcomes_df = runs_df.join(report.failures, "extract_id", "left").join(
        loaded_df, "extract_id", "left"
    )
    outcome = coalesce(
        when(col("outcome").isin(*extracts.FETCH_FAULTS), "fetch"),
        "outcome",
        when(isnull("n_rows"), "superseded").otherwise("loaded"),
    )
    n_stored = coalesce("n_rows", lit(0)).alias("n_stored")
    return outcomes_df.select(
        "extract_id", outcome.alias("outcome"), n_stored, "date_max"
    )


def ingest_receipts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Log the outcome, page count and fetched record count of each extract."""
    run_log_df = extracts.log_extract_runs(
        *_read_landing_tables(spark, data_dir), Warehouse(spark, destination)
    )
    return run_log_df.select("extract_id", "outcome", "n_pages", "n_fetched")


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the pages of each extract in pagination link order."""
    return extracts.get_valid_pages(*_read_landing_tables(spark, data_dir))


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each extract's fetched record count with the count reported by the API."""
    return extracts.reconcile_counts(*_read_landing_tables(spark, data_dir))


def extract_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks on each extract's records before loading."""
    profile_df = profile_batches(
        *extracts.convert_to_batches(*_read_landing_tables(spark, data_dir))
    )
    return evaluate_checks(profile_df).withColumnRenamed("batch_id", "extract_id")


def unpack_pages(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Explode valid pages into one row per record, with its position in the page."""
    pages_df = read_table(spark, data_dir, "api_pages")
    return pages.unpack(pages_df, Warehouse(spark, destination)).drop("payload")


def records_to_table(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Parse JSON records that match the schema into typed columns and quarantine the rest."""
    records_df = read_table(spark, data_dir, "wire_records")
    parsed_df = batches.load_records(records_df, Warehouse(spark, destination))
    return parsed_df.select("record_id", *SCALAR_FIELDS, networks_text())


def quarantine_records(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Quarantine JSON records that fail schema validation and return their rejection reasons."""
    records_df = read_table(spark, data_dir, "wire_records")
    return batches.quarantine_invalid_records(
        records_df, Warehouse(spark, destination)
    ).drop("payload")


def gated_load(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load batches that pass every quality check, rejecting all other batches in full."""
    loaded_df = batches.load_passing_batches(
        read_table(spark, data_dir, "record_batches"),
        read_table(spark, data_dir, "wire_records"),
        Warehouse(spark, destination),
    )
    output_columns = (REFERENCE, *SCOPE_KEYS, SAMPLED_AT, MEASURE)
    return loaded_df.select("record_id", "batch_id", *output_columns, n_networks())


def resume_load(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Load batches not committed by earlier runs and return the stored record count per batch."""
    warehouse = Warehouse(spark, destination)
    batches.load_new_batches(read_table(spark, data_dir, "wire_records"), warehouse)
    return batches.get_load_totals(warehouse)


def replace_raw_table(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Overwrite the raw table with a typed extract and return its rows."""
    warehouse = Warehouse(spark, destination)
    loads.replace_results(
        ensure_parallelism(
            read_with_inferred_schema(spark, data_dir, "raw_results"), SAMPLE
        ),
        warehouse,
    )
    return warehouse.table(loads.RAW_TABLE).select(*SCALAR_FIELDS, n_networks())


def load_receipt(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the result feed to its own table and return that table's row and column counts."""
    warehouse = Warehouse(spark, destination)
    feed_df = read_table(spark, data_dir, "result_feed").select(*FIELD_NAMES)
    load_result = loads.replace_results(
        feed_df, warehouse, "delivered_results", allow_empty=True
    )
    stored_df = warehouse.table(load_result.table)
    return stored_df.agg(*shape(stored_df))


def conform_schema(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Conform the legacy extract, which has fewer columns, to the full schema."""
    legacy_df = read_with_inferred_schema(spark, data_dir, "narrow_results")
    conformed_df = loads.load_with_string_dates(
        legacy_df, Warehouse(spark, destination), "conformed_results"
    )
    return conformed_df.select(*SCALAR_FIELDS, networks_text())


def parse_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the legacy extract's date strings as timestamps, marking each ok, missing or invalid."""
    dates_df = read_table(spark, data_dir, "narrow_results").select(
        REFERENCE,
        col(SAMPLED_AT).alias("date_text"),
        parse_instant(SAMPLED_AT).alias("sampled_at"),
    )
    status = when(isnotnull("sampled_at"), "ok").when(col("date_text") != "", "invalid")
    return dates_df.withColumn("status", status.otherwise("missing"))


def _read_landing_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "extract_runs"), read_table(
        spark, data_dir, "api_pages"
    )
