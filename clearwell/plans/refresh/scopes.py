"""Reload individual scopes from their latest batch, or preview the resulting changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, every, isnotnull, struct, when

from clearwell.functions.json_values import as_number, as_string, parse_json_strict
from clearwell.functions.measures import finite_or_null
from clearwell.operators.joins import join_skewed
from clearwell.operators.keyed import get_max_row_per_key
from clearwell.operators.records import rejection_reason, parse_records
from clearwell.operators.rows import union_with_label, with_computed_column
from clearwell.schema import MEASURE, REFERENCE, RESULT_SCHEMA, SCOPE_KEYS
from clearwell.storage.scratch import materialize
from clearwell.storage.warehouse import Transaction

UNUSABLE_BATCHES = "unusable_batches"


def get_latest_batch_per_scope(batches: DataFrame) -> DataFrame:
    """Return the most recently landed ``batch_id`` for each scope."""
    candidates = batches.select(*SCOPE_KEYS, "landed_at", "batch_id")
    return get_max_row_per_key(candidates, SCOPE_KEYS, ["landed_at", "batch_id"]).drop(
        "landed_at"
    )


def reload_scopes(
    batches: DataFrame, records: DataFrame, txn: Transaction, table: str
) -> None:
    """Replace each scope's stored rows with its latest non-empty batch that has no invalid records.

    Records outside the requested scope are dropped, so a scope is only ever changed by its own
    batches. New rows carry their ``batch_id`` as a lineage column.
    """
    record_counts = records.groupBy("batch_id").agg(
        count("*").alias("n_records"),
        count(rejection_reason(RESULT_SCHEMA)).alias("n_bad"),
    )
    batches_with_counts = batches.join(record_counts, "batch_id", "left")
    batch_stats = materialize(batches_with_counts.fillna(0, ["n_records", "n_bad"]))
    is_usable = (col("n_records") > 0) & (col("n_bad") == 0)
    txn.upsert(UNUSABLE_BATCHES, batch_stats.filter(~is_usable), ["batch_id"])

    latest_batches = materialize(
        get_latest_batch_per_scope(batch_stats.filter(is_usable))
    )
    requests = latest_batches.select("batch_id", struct(*SCOPE_KEYS).alias("requested"))
    parsed = parse_records(
        join_skewed(records, requests, ["batch_id"]), RESULT_SCHEMA, requests.columns
    )
    new_rows = parsed.filter(struct(*SCOPE_KEYS) == col("requested")).drop("requested")
    txn.declare(table, new_rows.schema, as_lineage=True)
    txn.swap(table, latest_batches.select(*SCOPE_KEYS), new_rows)


def preview_reload(
    results: DataFrame, batches: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the analyses ``added``, ``removed`` or ``changed`` in each scope's latest batch.

    Analyses are compared by their maximum finite measure on each side. Scopes without a batch are
    excluded because a reload would not affect them.
    """
    latest_batches = materialize(get_latest_batch_per_scope(batches))
    payload_schema = f"struct<{REFERENCE}:variant,{MEASURE}:variant>"
    fetched = with_computed_column(
        records, "record", parse_json_strict("payload", payload_schema)
    ).select(
        "batch_id",
        as_string(col("record")[REFERENCE]).alias(REFERENCE),
        as_number(col("record")[MEASURE]).alias(MEASURE),
    )
    sides = {
        False: join_skewed(
            results.select(*SCOPE_KEYS, REFERENCE, MEASURE), latest_batches, SCOPE_KEYS
        ),
        True: join_skewed(fetched, latest_batches, ["batch_id"]),
    }
    is_new = col("is_new")
    value = finite_or_null(MEASURE)
    compared = (
        union_with_label(sides, "is_new")
        .filter(isnotnull(REFERENCE))
        .groupBy(*SCOPE_KEYS, REFERENCE, "batch_id")
        .agg(
            when(every(is_new), "added")
            .when(every(~is_new), "removed")
            .alias("change"),
            F.max(when(~is_new, value)).alias("old_value"),
            F.max(when(is_new, value)).alias("new_value"),
        )
    )
    changed_label = when(~col("old_value").eqNullSafe(col("new_value")), "changed")
    return compared.withColumn("change", coalesce("change", changed_label)).filter(
        isnotnull("change")
    )
