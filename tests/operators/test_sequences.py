"""Compare sliced window operators with reference loops over each key's sorted rows."""

import random
from datetime import timedelta
from functools import partial
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from clearwell.operators import sequences
from clearwell.operators.sequences import MAX, SUM
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.samples import parse_utc


@pytest.fixture(scope="module")
def series():
    """Generate dense, sparse and single-row series, aligned so some rows fall on slice boundaries."""
    rng = random.Random(4)

    def generate_points(count):
        hours = sorted(rng.sample(range(0, 2400, 6), count))
        values = [rng.choice([1, 1, 1, 1, 7, None]) for _ in hours]
        return list(
            zip(
                (parse_utc("1969-12-01") + timedelta(hours=hour) for hour in hours),
                values,
            )
        )

    return {
        "dense": generate_points(250),
        "lone": generate_points(1),
        "sparse": generate_points(14),
    }


@pytest.fixture
def rows(spark, series):
    records = [(key, *point) for key, points in series.items() for point in points]
    return spark.createDataFrame(records, "key string, at timestamp, value long")


@pytest.fixture(params=["time", "range"])
def sliced(request, rows, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    if request.param == "time":
        return sequences.slice_by_time(rows, "at", timedelta(days=1))
    return sequences.slice_by_range(rows, ["key"], "at")


def test_previous_order_value_crosses_slice_boundaries(sliced, series):
    actual = collect_sorted_rows(
        sequences.with_previous_order_value(sliced, ["key"], "at", "before"),
        "key",
        "at",
        "before",
    )
    assert actual == [
        (key, timestamp, points[index - 1][0] if index else None)
        for key, points in series.items()
        for index, (timestamp, _) in enumerate(points)
    ]


@pytest.mark.parametrize(
    ("how", "combine"), [(SUM, sum), (MAX, partial(max, default=None))]
)
def test_running_aggregate_covers_all_preceding_rows(sliced, series, how, combine):
    result_df = sequences.with_running_aggregate(
        sliced, ["key"], "at", "so_far", col("value"), how
    )
    assert collect_sorted_rows(result_df, "key", "at", "so_far") == [
        (key, timestamp, combine([value for _, value in points[:index] if value]))
        for key, points in series.items()
        for index, (timestamp, _) in enumerate(points)
    ]


def test_consecutive_runs_are_merged_across_slices(sliced, series):
    expected = []
    for key, points in series.items():
        runs = [list(run) for _, run in groupby(points, key=lambda point: point[1])]
        for run, next_run_start in zip(runs, [*(run[0][0] for run in runs[1:]), None]):
            expected.append((key, *run[0], run[-1][0], len(run), next_run_start))
    result_df = sequences.find_consecutive_runs(sliced, ["key"], "at", "value")
    assert (
        collect_sorted_rows(
            result_df, "key", "first", "value", "last", "length", "following"
        )
        == expected
    )


@pytest.mark.parametrize("days", [5, 7, 10, 30])
def test_trailing_window_bounds_are_inclusive(rows, series, days):
    duration = timedelta(days=days)
    df = rows.withColumn("peak", col("value"))
    result_df = sequences.aggregate_trailing_window(
        df, ["key"], "at", duration, {"value": SUM, "peak": MAX}
    )
    expected = []
    for key, points in series.items():
        for end, _ in points:
            window_values = [
                value
                for timestamp, value in points
                if end - duration <= timestamp <= end and value
            ]
            expected.append(
                (key, end, sum(window_values), max(window_values, default=None))
            )
    assert collect_sorted_rows(result_df) == expected


def test_large_value_outside_window_causes_no_precision_loss(spark):
    points = [("k", parse_utc("2020-01-01"), 1e30), ("k", parse_utc("2022-01-01"), 0.5)]
    df = spark.createDataFrame(points, "key string, at timestamp, value double")
    result_df = sequences.aggregate_trailing_window(
        df, ["key"], "at", timedelta(days=365), {"value": SUM}
    )
    assert collect_sorted_rows(result_df) == points


def test_consecutive_runs_use_two_shuffles_neither_by_key_alone(rows):
    plan = get_physical_plan(
        sequences.find_consecutive_runs(
            sequences.slice_by_time(rows, "at"), ["key"], "at", "value"
        )
    )
    shuffles = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert len(shuffles) == 2 and all("_slice" in line for line in shuffles)
