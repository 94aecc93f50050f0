"""Profile the keys and types of raw JSON before any schema is applied.

Records hold their JSON in ``payload`` and are counted only if it is a well-formed JSON object.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import StructType

from clearwell.functions.expressions import quoted, string_array_literal
from clearwell.functions.json_values import (
    as_elements,
    as_members,
    get_json_type,
    parse_json_strict,
)
from clearwell.operators.records import (
    missing_keys,
    type_mismatch_keys,
    unknown_keys,
    with_members,
)
from clearwell.operators.rows import sort_and_number_rows, with_computed_column


def get_field_types(
    records: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and the JSON type of each of ``fields`` for every record."""
    fields_ddl = ", ".join(f"{quoted(name)}: variant" for name in fields)
    parsed_df = with_computed_column(
        records, "_fields", parse_json_strict("payload", f"struct<{fields_ddl}>")
    )
    json_types = (get_json_type(col("_fields")[name]).alias(name) for name in fields)
    return parsed_df.filter(isnotnull("_fields")).select(*keep, *json_types)


def count_field_types(records: DataFrame, field: str) -> DataFrame:
    """Count records by the JSON type of ``field``, most frequent first."""
    counts = get_field_types(records, [field]).groupBy(col(field).alias("kind"))
    counts = counts.agg(count("*").alias("n_records"))
    ranked_df = sort_and_number_rows(counts, [-col("n_records"), col("kind")])
    return ranked_df.select("kind", "position", "n_records")


def profile_top_level_keys(
    df: DataFrame, json_col: str, by: Sequence[str]
) -> DataFrame:
    """Return a ``count`` per group, key and JSON type, reporting non-objects as ``unreadable``."""
    unreadable = create_map(lit(""), lit("unreadable"))
    json_types = coalesce(_get_member_types(col("members")), unreadable)
    keys_df = with_members(df, json_col).select(
        *by, explode(json_types).alias("field", "kind")
    )
    return keys_df.groupBy(*by, "field", "kind").count()


def field_census(records: DataFrame, array_fields: Sequence[str] = ()) -> DataFrame:
    """Count occurrences of each key by JSON type, returning ``field``, ``kind`` and ``n_values``.

    Keys of the objects nested in ``array_fields`` are reported as ``<array_field>.<key>``.
    """
    members = col("members")

    def get_nested_types(name: str) -> Column:
        elements = coalesce(as_elements(members[name]), array())
        return transform(
            elements,
            lambda element: get_prefixed_types(f"{name}.", as_members(element)),
        )

    def get_prefixed_types(prefix: str, member_map: Column) -> Column:
        return struct(
            lit(prefix).alias("prefix"), _get_member_types(member_map).alias("kinds")
        )

    object_types = concat(
        array(get_prefixed_types("", members)), *map(get_nested_types, array_fields)
    )
    objects_df = _filter_json_objects(records).select(inline(object_types))
    keys_df = objects_df.select("prefix", explode("kinds").alias("key", "kind"))
    return keys_df.groupBy(concat("prefix", "key").alias("field"), "kind").agg(
        count("*").alias("n_values")
    )


def schema_drift(records: DataFrame, schema: StructType, by: str) -> DataFrame:
    """Report the top-level keys that are ``unknown``, ``retyped`` or ``vanished`` in each group.

    A key is ``vanished`` if it is missing from every record in the group. Only schema deviations
    are shuffled, plus one ``tally`` row per record to count the group's size.
    """
    members = col("members")

    def tag_keys(drift_type: str, keys: Column) -> Column:
        label = lit(drift_type).alias("drift")
        return transform(keys, lambda key: struct(key.alias("field"), label))

    fields = string_array_literal(schema.names)
    drift_entries = concat(
        tag_keys("tally", array(lit(""))),
        tag_keys("unknown", unknown_keys(members, schema)),
        tag_keys(
            "retyped", array_intersect(type_mismatch_keys(members, schema), fields)
        ),
        tag_keys("vanished", missing_keys(members, schema)),
    )
    counts = (
        _filter_json_objects(records)
        .select(by, inline(drift_entries))
        .groupBy(by, "field", "drift")
    )
    counts = counts.agg(count("*").alias("n_records"))

    drift = col("drift")
    n_records = col("n_records")
    # The number of unknown keys is unbounded, so keep them out of the tally's window partition.
    group_window = Window.partitionBy(by, when(drift == "unknown", col("field")))
    counts = counts.withColumn("_n_objects", F.max(n_records).over(group_window))
    is_always_missing = (drift == "vanished") & (n_records == col("_n_objects"))
    return counts.filter(drift.isin("unknown", "retyped") | is_always_missing).drop(
        "_n_objects"
    )


def _get_member_types(members: Column) -> Column:
    """Return a map from each key to the JSON type of its value."""
    return transform_values(members, lambda _, value: get_json_type(value))


def _filter_json_objects(records: DataFrame) -> DataFrame:
    return with_members(records).filter(isnotnull("members"))
