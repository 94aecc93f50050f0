"""Data quality checks for fetched batches, run on the raw JSON before a schema is applied.

Only records that are JSON objects are checked. A value is missing if it is absent or null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_size,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    inline,
    inline_outer,
    is_variant_null,
    isnull,
    lit,
    map_values,
    sort_array,
    struct,
    transform,
    when,
)

from clearwell.functions.expressions import is_true, let, string_array_literal
from clearwell.functions.json_values import as_string, get_json_type
from clearwell.functions.times import parse_instant
from clearwell.operators.checks import Check
from clearwell.operators.profile import time_span
from clearwell.operators.records import missing_keys, unknown_keys, with_members
from clearwell.schema import (
    COMMUNE,
    FIELD_NAMES,
    MEASURE,
    NETWORKS,
    PARAMETER,
    REFERENCE,
    RESULT_SCHEMA,
    SAMPLED_AT,
    SCOPE_KEYS,
)

_SCOPE_LABELS = {COMMUNE: "commune", PARAMETER: "parametre"}


def profile_batches(
    batches_df: DataFrame,
    records_df: DataFrame,
    extra_counters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each batch with the metrics needed for its checks and summary.

    ``extra_counters`` maps additional metric names to conditions on a record's ``members`` to count.

    Each record is parsed once and exploded into entries for its reference, its two scope codes and
    any unknown keys. Identical entries are pre-aggregated before the per-batch aggregation, which
    avoids skew by spreading a large batch across many tasks.
    """
    counters = _record_counters() | dict(extra_counters or {})
    entries_df = _aggregate_by_content(records_df, counters)

    topic, value = col("topic"), col("value")
    # Each record has exactly one reference entry, so sum only those to avoid double counting.
    counts = {name: F.sum(when(topic == REFERENCE, col(name))) for name in counters}
    n_references = count_if((topic == REFERENCE) & (col("n_rows") > 0))
    counts["n_duplicates"] = counts["n_rows"] - n_references
    counts["n_columns"] = bit_count(bit_or("known_keys")) + count_if(topic == "key")
    counts["n_missing"] = counts["n_rows"] * counts["n_columns"] - counts["n_filled"]
    other_metrics = {"date_min": F.min("date_min"), "date_max": F.max("date_max")}
    for scope_key, label in _SCOPE_LABELS.items():
        string_value = when((topic == scope_key) & col("is_text"), value)
        counts[f"n_{label}s"] = count_if((topic == scope_key) & value.isNotNull())
        other_metrics[f"any_{label}"] = F.max(string_value)
        other_metrics[f"{label}s"] = sort_array(collect_list(string_value))
    metrics_df = entries_df.groupBy("batch_id").agg(
        *(metric.alias(name) for name, metric in (counts | other_metrics).items())
    )
    return batches_df.join(metrics_df, "batch_id", "left").fillna(0, list(counts))


def build_batch_checks() -> list[Check]:
    """Build the pass/fail checks to evaluate on the output of ``profile_batches``."""

    def build_scope_check(scope_key: str, label: str) -> Check:
        return Check(
            label, col(f"n_{label}s"), 1, is_true(col(f"any_{label}") == col(scope_key))
        )

    return [
        Check("rows", col("n_rows"), col("expected_rows")),
        Check("columns", col("n_columns"), len(FIELD_NAMES)),
        Check("unique", col("n_duplicates")),
        *(
            build_scope_check(scope_key, label)
            for scope_key, label in _SCOPE_LABELS.items()
        ),
        Check("numeric", col("n_not_numeric")),
        Check("dates", col("n_undated")),
        Check("reseaux", col("n_not_listed")),
    ]


def evaluate_checks(profile_df: DataFrame) -> DataFrame:
    """Return a pass/fail flag per check. Missing values are only counted, as many are expected."""
    rows_ok, columns_ok, unique_ok, *content_flags = (
        check.passed().alias(f"{check.name}_ok") for check in build_batch_checks()
    )
    return profile_df.select(
        "batch_id", rows_ok, columns_ok, unique_ok, "n_missing", *content_flags
    )


def build_check_report(
    profile_df: DataFrame, checks: Sequence[Check] = ()
) -> DataFrame:
    """Return one row per batch and check, with the observed and expected values."""
    report_rows = array(
        *(check.report_line() for check in checks or build_batch_checks())
    )
    return profile_df.select("batch_id", inline(report_rows))


def summary(profile_df: DataFrame) -> DataFrame:
    """Return the summary metrics for each batch."""
    return profile_df.select(
        "batch_id",
        "n_rows",
        "n_columns",
        "n_duplicates",
        "n_missing",
        concat_ws(",", "communes").alias("communes"),
        concat_ws(",", "parametres").alias("parametres"),
        "date_min",
        "date_max",
        (col("n_not_listed") == 0).alias("structure_ok"),
    )


def _record_counters() -> dict[str, Column]:
    """Return the per-record expressions that are summed into batch-level counts."""
    members = col("members")
    is_object = members.isNotNull()
    non_null_values = F.filter(
        map_values(members), lambda value: ~is_variant_null(value)
    )
    return {
        "n_rows": is_object,
        "n_filled": array_size(non_null_values),
        "n_not_numeric": ~get_json_type(members[MEASURE]).isin(
            "number", "null", "absent"
        ),
        "n_undated": is_object & isnull("sampled_at"),
        "n_not_listed": is_object & (get_json_type(members[NETWORKS]) != "array"),
    }


def _aggregate_by_content(
    records_df: DataFrame, counters: Mapping[str, Column]
) -> DataFrame:
    """Aggregate the date range, known keys and counters for each distinct entry in a batch."""
    members = col("members")
    sampled_at = let(as_string(members[SAMPLED_AT]), parse_instant)
    parsed_df = with_members(records_df).withColumn("sampled_at", sampled_at)
    record_metrics_df = parsed_df.select(
        "batch_id",
        "sampled_at",
        _known_keys_bitmask(members).alias("known_keys"),
        _content_key(members).alias("facts"),
        *(counter.cast("long").alias(name) for name, counter in counters.items()),
    )
    entries_df = record_metrics_df.select("*", inline_outer("facts"))
    return entries_df.groupBy("batch_id", "topic", "is_text", "value").agg(
        *time_span("sampled_at"),
        bit_or("known_keys").alias("known_keys"),
        *(F.sum(name).alias(name) for name in counters),
    )


def _known_keys_bitmask(members: Column) -> Column:
    """Return a bitmask of the schema fields present in a record."""
    field_names = string_array_literal(FIELD_NAMES)
    full_mask = lit(2 ** len(FIELD_NAMES) - 1).cast("long")

    def clear_bit(mask: Column, missing_key: Column) -> Column:
        return mask - F.pow(2, array_position(field_names, missing_key) - 1).cast(
            "long"
        )

    return aggregate(missing_keys(members, RESULT_SCHEMA), full_mask, clear_bit)


def _content_key(members: Column) -> Column:
    def build_entry(topic: str, is_text: Column, value: Column) -> Column:
        return struct(
            lit(topic).alias("topic"), is_text.alias("is_text"), value.alias("value")
        )

    unknown_key_entries = transform(
        unknown_keys(members, RESULT_SCHEMA),
        lambda key: build_entry("key", lit(True), key),
    )
    value_entries = (
        build_entry(
            name, as_string(members[name]).isNotNull(), members[name].cast("string")
        )
        for name in (REFERENCE, *SCOPE_KEYS)
    )
    return concat(array(*value_entries), coalesce(unknown_key_entries, array()))
