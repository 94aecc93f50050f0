from datetime import datetime

from clearwell.operators.rows import (
    take_ordered,
    union_with_label,
    unnest,
    where_between,
)
from tests.compare import collect_sorted_rows
from tests.samples import parse_utc


def test_where_between_is_half_open_and_supports_utc_offsets(spark):
    timestamps = [
        parse_utc("2023-12-31T23:59:59.999999"),
        parse_utc("2024-01-01"),
        None,
    ]
    df = spark.createDataFrame(list(enumerate(timestamps)), "id int, at timestamp")
    start, middle, end = map(
        datetime.fromisoformat, ("2023-01-01", "2024-01-01T01:00+01:00", "2025-01-01")
    )
    assert collect_sorted_rows(where_between(df, "at", start, middle), "id") == [(0,)]
    assert collect_sorted_rows(where_between(df, "at", middle, end), "id") == [(1,)]


def test_unnest_keeps_duplicate_and_null_elements_but_drops_empty_arrays(spark):
    arrays = [[], None, [("N1", "x"), ("N1", "x"), None]]
    schema = "id int, entries array<struct<code:string,nom:string>>"
    df = spark.createDataFrame(list(enumerate(arrays)), schema)
    unnested_df = unnest(df, "entries", ["id"], {"code": "network"})
    assert collect_sorted_rows(unnested_df, "id", "network") == [
        (2, None),
        (2, "N1"),
        (2, "N1"),
    ]


def test_take_ordered_sorts_nulls_last_and_allows_fewer_rows_than_limit(spark):
    df = spark.createDataFrame([(None,), ("b",), ("B",)], "name string")
    assert collect_sorted_rows(take_ordered(df, ["name"], 5)) == [
        (1, "B"),
        (2, "b"),
        (3, None),
    ]


def test_union_with_label_matches_columns_by_name(spark):
    tables = {
        "old": spark.sql("SELECT 1 AS a"),
        "new": spark.sql("SELECT 2 AS b, 1 AS a"),
    }
    assert collect_sorted_rows(union_with_label(tables, "source")) == [
        ("new", 1, 2),
        ("old", 1, None),
    ]
