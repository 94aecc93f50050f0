from math import inf, nan

import pytest
from pyspark.sql.functions import col, explode, lit

from clearwell.operators import checks
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.samples import parse_utc

CASES = [
    (
        "string",
        ["a", "a", "a", "b", None, None],
        lambda _: checks.unique("x"),
        3,
        False,
    ),
    ("string", ["a", "a", None, None], lambda _: checks.unique("x", "x"), 2, False),
    ("string", ["a", "A", None], lambda _: checks.unique("x"), 0, True),
    ("string", ["a", "a"], lambda _: checks.row_count(2), 2, True),
    ("string", ["a"], lambda _: checks.row_count(lit(None)), 1, False),
    ("string", ["45234", None], lambda _: checks.check_constant("x", "45234"), 0, True),
    (
        "string",
        ["45234", "45235"],
        lambda _: checks.check_constant("x", "45234"),
        1,
        False,
    ),
    ("string", [None], lambda _: checks.check_constant("x", "45234"), 0, False),
    ("double", [3.5, None, nan, inf], checks.not_null, 2, False),
    ("double", [3.5, None, nan, inf], checks.numeric, 0, True),
    ("string", ["3.5", None], checks.numeric, 1, False),
    ("timestamp", [parse_utc("2026-01-01")], checks.timestamp, 0, True),
    ("timestamp", [None], checks.timestamp, 1, False),
    ("string", ["2026-01-01"], checks.timestamp, 1, False),
    ("array<int>", [[]], checks.array, 0, True),
    ("array<int>", [None], checks.array, 1, False),
    ("array<int>", [], checks.array, 0, True),
    ("int", [1, -1, None], lambda _: checks.rule("positive", col("x") > 0), 1, False),
]


@pytest.mark.parametrize(("kind", "values", "make_check", "observed", "passed"), CASES)
def test_checks_report_observed_value_and_pass_status(
    spark, kind, values, make_check, observed, passed
):
    df = spark.range(1).select(explode(lit(values).cast(f"array<{kind}>")).alias("x"))
    report_df = checks.run_checks(df, [make_check(df.schema["x"])])
    assert collect_sorted_rows(report_df, "observed", "passed") == [(observed, passed)]


def test_suite_scans_input_once_and_reports_by_group(spark):
    df = spark.range(5).withColumn("half", col("id") % 2)
    suite = [checks.row_count(3), checks.column_count(df, 2), checks.unique("id")]
    report_df = checks.run_checks(df, suite, by=["half"])
    assert get_physical_plan(report_df).count("Range (0, 5") == 1
    assert collect_sorted_rows(report_df.filter("NOT passed")) == [
        (1, "row_count", 2, 3, False)
    ]
