"""Test helpers for comparing Spark results with reference results and inspecting query plans."""

import math
import re
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables it references in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result: pa.Table, data_dir: str | Path, sql: str) -> None:
    """Assert that ``result`` has the same schema and rows as the SQL result, ignoring order."""
    actual = _normalize_table(result)
    expected = _normalize_table(run_sql(data_dir, sql))
    assert actual.schema == expected.schema
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order. Floats use a tolerance, and NaN equals NaN."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, with timestamps in UTC."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(map(_to_utc, row)) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final AQE plan."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def get_join_row_counts(df: DataFrame) -> list[int]:
    """Return the output row count of each join. Call after an action on ``df``."""
    return _collect_plan_metrics(df, "Join", "numOutputRows")


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle. Call after an action on ``df``."""
    return _collect_plan_metrics(df, "^Exchange", "shuffleRecordsWritten")


def _collect_plan_metrics(df: DataFrame, node_pattern: str, metric: str) -> list[int]:
    counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if re.search(node_pattern, node.nodeName()):
            counts.append(node.longMetric(metric).value())
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return counts


def _to_utc(value: object) -> object:
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _normalize_table(table: pa.Table) -> pa.Table:
    def strip_timezone(column: pa.ChunkedArray) -> pa.ChunkedArray:
        return (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )

    return pa.table(
        {name: strip_timezone(table[name]) for name in sorted(table.column_names)}
    )


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding errors cannot reorder distinct rows."""
    exact = ["" if isinstance(value, float) else repr(value) for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return exact, [
        (True, 0.0) if math.isnan(value) else (False, value) for value in floats
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
