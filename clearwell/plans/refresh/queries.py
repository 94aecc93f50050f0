"""Incremental jobs and change reports over a folder of input tables.

``destination`` is the warehouse folder to update. If a job's target table does not exist there, the
job first initializes it from the input. Without a destination, a job uses a scratch warehouse that
is deleted when the application exits.
"""

from pyspark.sql import DataFrame, SparkSession

from clearwell.plans.ingestion.loads import RAW_TABLE, replace_results
from clearwell.plans.refresh import history, indicators, scopes
from clearwell.schema import (
    MEASURE,
    REFERENCE,
    RESULT_TEXT,
    SAMPLE,
    SAMPLED_AT,
    SCOPE_KEYS,
)
from clearwell.sources.tables import read_table, ensure_parallelism
from clearwell.storage.warehouse import Warehouse


def refresh_scopes(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Overwrite each scope with its latest usable batch, leaving scopes without one unchanged."""
    warehouse = _init_warehouse_with_raw_table(spark, data_dir, destination)
    with warehouse.transaction() as txn:
        scopes.reload_scopes(*_read_fetched_batches(spark, data_dir), txn, RAW_TABLE)
    reloaded = warehouse.snapshot().with_lineage(RAW_TABLE)
    return reloaded.select(REFERENCE, *SCOPE_KEYS, SAMPLED_AT, MEASURE, "batch_id")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scope's stored analyses with its latest batch, without reloading the scope."""
    results = read_table(spark, data_dir, "raw_results")
    return scopes.preview_reload(results, *_read_fetched_batches(spark, data_dir))


def refresh_yearly_indicators(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Update the stored yearly indicators that are affected by the feed."""
    warehouse = Warehouse(spark, destination)
    results = read_table(spark, data_dir, "raw_results")
    if indicators.YEARLY_INDICATORS not in warehouse.snapshot():
        indicators.rebuild_indicators(results, warehouse)
    return indicators.refresh(
        results, read_table(spark, data_dir, "result_feed"), warehouse
    )


def result_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each delivered result, with its validity period."""
    return history.build_result_versions(read_table(spark, data_dir, "result_feed"))


def distributor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commune's distributor history, derived from its samples."""
    return history.build_distributor_periods(read_table(spark, data_dir, "raw_results"))


def publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, p95 and maximum delay of new results, to size a load's lookback window."""
    return history.compute_arrival_delays(
        read_table(spark, data_dir, "result_feed"),
        read_table(spark, data_dir, "raw_results"),
    )


def _init_warehouse_with_raw_table(
    spark: SparkSession, data_dir: str, destination: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, destination)
    if RAW_TABLE not in warehouse.snapshot():
        results = ensure_parallelism(read_table(spark, data_dir, "raw_results"), SAMPLE)
        replace_results(results, warehouse, allow_empty=True)
    return warehouse


def _read_fetched_batches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    batches = read_table(spark, data_dir, "record_batches")
    return batches, read_table(spark, data_dir, "wire_records")
