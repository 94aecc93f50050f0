"""Run streaming jobs over a folder of input tables until all available data is processed.

With a ``destination``, subsequent runs process only new files. Without one, each job starts from
the beginning in a temporary warehouse that lasts for the lifetime of the application.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clearwell.plans.common import n_networks
from clearwell.schema import MEASURE, REFERENCE, RESULT_TEXT, SAMPLED_AT, SCOPE_KEYS
from clearwell.sources.tables import stream_table
from clearwell.storage.warehouse import Snapshot, Warehouse
from clearwell.streaming import jobs


def stream_ingest_pages(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Parse and store records from new pages, quarantining invalid records and responses."""
    snapshot = _run_until_caught_up(
        jobs.ingest_pages, ["api_pages"], spark, data_dir, destination
    )
    return snapshot.table(jobs.STREAMED_RESULTS).select(
        "response_id",
        "pos",
        "extract_id",
        REFERENCE,
        *SCOPE_KEYS,
        SAMPLED_AT,
        MEASURE,
        n_networks()
    )


def stream_dedup_deliveries(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Ingest the feed, deduplicating by ``delivery_id``."""
    snapshot = _run_until_caught_up(
        jobs.land_deliveries, ["result_feed"], spark, data_dir, destination
    )
    return snapshot.table(jobs.LANDED_DELIVERIES).select(
        "delivery_id", "received_at", REFERENCE, *SCOPE_KEYS, SAMPLED_AT, RESULT_TEXT
    )


def stream_upsert_results(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Maintain the latest delivered version of each analysis."""
    snapshot = _run_until_caught_up(
        jobs.upsert_results, ["result_feed"], spark, data_dir, destination
    )
    return snapshot.table(jobs.CURRENT_RESULTS).select(
        REFERENCE,
        "delivery_id",
        "received_at",
        *SCOPE_KEYS,
        SAMPLED_AT,
        RESULT_TEXT,
        MEASURE
    )


def stream_daily_quality(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Maintain daily counts of missing values and invalid measures in the feed."""
    snapshot = _run_until_caught_up(
        jobs.watch_daily_quality, ["result_feed"], spark, data_dir, destination
    )
    return snapshot.table(jobs.DAILY_QUALITY)


def stream_conformity_alerts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Maintain a single alert for each sample that the feed reports as failing."""
    snapshot = _run_until_caught_up(
        jobs.raise_alerts, ["result_feed"], spark, data_dir, destination
    )
    return snapshot.table(jobs.CONFORMITY_ALERTS)


def stream_batch_completion(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Track whether each batch is waiting for records, complete or over its expected count."""
    input_tables = ["record_batches", "wire_records"]
    snapshot = _run_until_caught_up(
        jobs.track_completion, input_tables, spark, data_dir, destination
    )
    return snapshot.table(jobs.BATCH_COMPLETION)


def _run_until_caught_up(
    job: Callable[..., StreamingQuery],
    input_tables: Sequence[str],
    spark: SparkSession,
    data_dir: str,
    destination: str | None,
) -> Snapshot:
    warehouse = Warehouse(spark, destination)
    job(
        *(stream_table(spark, data_dir, name) for name in input_tables), warehouse
    ).awaitTermination()
    return warehouse.snapshot()
