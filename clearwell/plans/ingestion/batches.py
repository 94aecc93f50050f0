"""Load batches of JSON records with per-record validation, a quality gate or resumable commits."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from clearwell.operators.joins import where_id_in
from clearwell.operators.records import (
    validate_and_parse_records,
    rejection_reason,
    parse_records,
)
from clearwell.operators.rows import with_computed_column
from clearwell.plans.quality.batches import build_batch_checks, profile_batches
from clearwell.schema import RESULT_SCHEMA, SAMPLED_AT, SCOPE_KEYS
from clearwell.storage.scratch import materialize
from clearwell.storage.warehouse import Snapshot, Transaction, Warehouse

TYPED_RECORDS = "typed_records"
QUARANTINED_RECORDS = "quarantined_records"

CHECKED_RECORDS = "checked_records"
REJECTED_BATCHES = "rejected_batches"

LOADED_RECORDS = "loaded_records"
REJECTED_RECORDS = "rejected_records"
COMMITTED_BATCHES = "committed_batches"

_ID_COLUMNS = ("record_id", "batch_id")
_ID_FIELDS = [StructField(name, LongType()) for name in _ID_COLUMNS]
_TYPED_SCHEMA = StructType([*_ID_FIELDS, *RESULT_SCHEMA])
_REJECTED_SCHEMA = (
    StructType([*_ID_FIELDS]).add("reason", "string").add("payload", "string")
)


def load_records(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish valid records as typed rows and quarantine invalid ones in a single pass."""
    with warehouse.transaction() as txn:
        txn.drop(TYPED_RECORDS, QUARANTINED_RECORDS)
        _validate_and_append(records, txn, TYPED_RECORDS, QUARANTINED_RECORDS)
    return warehouse.table(TYPED_RECORDS)


def quarantine_invalid_records(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the quarantine table with each invalid record's raw payload and ``reason``."""
    validated = with_computed_column(records, "reason", rejection_reason(RESULT_SCHEMA))
    rejected = validated.filter(isnotnull("reason"))
    return warehouse.replace(
        QUARANTINED_RECORDS, rejected.select(*_REJECTED_SCHEMA.names)
    )


def load_passing_batches(
    batches: DataFrame, records: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the checked table with the batches that pass every check, all or nothing per batch.

    Rejected batches are recorded with their ``failed_checks``. If none passes, the table is unchanged.
    """
    extra_counts = {
        "n_unloadable": rejection_reason(RESULT_SCHEMA, col("members")).isNotNull()
    }
    pass_conditions = {check.name: check.passed() for check in build_batch_checks()}
    pass_conditions["schema"] = col("n_unloadable") == 0
    failed_checks = array_compact(
        array(*(when(~passed, name) for name, passed in pass_conditions.items()))
    )
    profile = profile_batches(batches, records, extra_counts)
    check_results = materialize(
        profile.select("batch_id", *SCOPE_KEYS, failed_checks.alias("failed_checks"))
    )

    all_passed = size("failed_checks") == 0
    passing_batches = check_results.filter(all_passed)
    with warehouse.transaction() as txn:
        txn.replace(REJECTED_BATCHES, check_results.filter(~all_passed))
        txn.declare(CHECKED_RECORDS, _TYPED_SCHEMA)
        if not passing_batches.isEmpty():
            typed_records = parse_records(
                where_id_in(records, passing_batches, "batch_id"),
                RESULT_SCHEMA,
                _ID_COLUMNS,
            )
            txn.replace(CHECKED_RECORDS, typed_records)
    return warehouse.table(CHECKED_RECORDS)


def load_new_batches(records: DataFrame, warehouse: Warehouse, commits: int = 8) -> int:
    """Incrementally append the records not yet committed and return the number of commits made.

    The load is split into at most ``commits`` batch ranges, so an interruption loses at most one.
    Each range's typed rows, rejected rows and commit log entries are committed atomically.
    Late-arriving records are also loaded, because their batch's fingerprint no longer matches the log.
    """
    with warehouse.transaction() as txn:
        txn.declare(LOADED_RECORDS, _TYPED_SCHEMA)
        txn.declare(REJECTED_RECORDS, _REJECTED_SCHEMA)
    pending_batches = materialize(_find_pending_batches(records, warehouse.snapshot()))
    n_commits = 0
    for in_range in _batch_range_predicates(pending_batches, commits):
        with warehouse.transaction() as txn:
            range_batches = pending_batches.filter(in_range)
            new_records = where_id_in(records, range_batches, "batch_id")
            if (
                COMMITTED_BATCHES in txn
                and not range_batches.filter("is_begun").isEmpty()
            ):
                committed_ids = _ids(
                    txn.table(LOADED_RECORDS), txn.table(REJECTED_RECORDS)
                )
                new_records = new_records.join(
                    committed_ids.filter(in_range), "record_id", "left_anti"
                )
            appended = _validate_and_append(
                new_records, txn, LOADED_RECORDS, REJECTED_RECORDS
            )
            txn.append(
                COMMITTED_BATCHES, _compute_batch_fingerprints(_ids(*appended.values()))
            )
        n_commits += 1
    return n_commits


def get_load_totals(warehouse: Warehouse) -> DataFrame:
    """Return the stored and rejected record counts and the latest stored sampling date per batch."""
    snapshot = warehouse.snapshot()
    stored = snapshot.table(LOADED_RECORDS).select("batch_id", SAMPLED_AT)
    rejected = snapshot.table(REJECTED_RECORDS).select("batch_id", "reason")
    all_records = stored.unionByName(rejected, allowMissingColumns=True)
    return all_records.groupBy("batch_id").agg(
        count_if(isnull("reason")).alias("n_stored"),
        count("reason").alias("n_rejected"),
        F.max(SAMPLED_AT).alias("date_max"),
    )


def _validate_and_append(
    records: DataFrame, txn: Transaction, typed_table: str, rejected_table: str
) -> dict[str, DataFrame]:
    validated = validate_and_parse_records(records, RESULT_SCHEMA, _ID_COLUMNS)
    target_table = when(isnull("reason"), typed_table).otherwise(rejected_table)
    return txn.append_routed(
        validated,
        target_table,
        {typed_table: _TYPED_SCHEMA.names, rejected_table: _REJECTED_SCHEMA.names},
    )


def _ids(typed_records: DataFrame, rejected_records: DataFrame) -> DataFrame:
    return typed_records.select(*_ID_COLUMNS).union(
        rejected_records.select(*_ID_COLUMNS)
    )


def _compute_batch_fingerprints(records: DataFrame) -> DataFrame:
    """Compute each batch's record count and id digest, both mergeable across disjoint subsets."""
    return records.groupBy("batch_id").agg(
        count("*").alias("n_records"), bit_xor(xxhash64("record_id")).alias("digest")
    )


def _find_pending_batches(records: DataFrame, snapshot: Snapshot) -> DataFrame:
    source_fingerprints = _compute_batch_fingerprints(records)
    if COMMITTED_BATCHES not in snapshot:
        return source_fingerprints.select("batch_id", lit(False).alias("is_begun"))
    committed = snapshot.table(COMMITTED_BATCHES).groupBy("batch_id")
    committed = committed.agg(
        struct(F.sum("n_records"), bit_xor("digest")).alias("committed")
    )
    joined = source_fingerprints.join(committed, "batch_id", "left")
    mismatched = joined.filter(
        ~struct("n_records", "digest").eqNullSafe(col("committed"))
    )
    return mismatched.select("batch_id", isnotnull("committed").alias("is_begun"))


def _batch_range_predicates(
    pending_batches: DataFrame, max_ranges: int
) -> Iterator[Column]:
    """Yield ``batch_id`` range predicates that split the batches about evenly and allow scan pruning."""
    batch_id = col("batch_id")
    percentiles = [i / max_ranges for i in range(1, max_ranges + 1)]
    bounds = pending_batches.agg(
        F.min(batch_id), F.max(batch_id), percentile_approx(batch_id, percentiles)
    )
    lower, max_id, split_points = bounds.first()
    if split_points is None:
        return
    for upper in sorted(
        {*(point for point in split_points[:-1] if lower <= point < max_id), max_id}
    ):
        yield batch_id.between(lower, upper)
        lower = upper + 1
