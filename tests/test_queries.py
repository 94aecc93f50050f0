"""Check every query against its SQL definition on realistic, edge-case and empty tables."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from inspect import signature
from itertools import product
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from clearwell import catalog
from clearwell.plans.ingestion.loads import EmptyLoadError
from tests.compare import assert_matches_sql, get_physical_plan

QUERIES = catalog.queries()
DEFINITIONS = catalog.load_sql_definitions()
DATASETS = ("realistic", "awkward", "empty")
EMPTY_LOAD_CASE = ("empty", "replace_raw_table")
# Spark local property inherited by a query's threads and streams.
LABEL = "test.query"

WHOLE_ROW_PROFILE_QUERIES = (
    "raw_quality_summary",
    "duplicate_keys",
    "null_counts",
    "null_ranking",
    "null_counts_by_parameter",
    "approx_column_cardinality",
)

# Queries that process skewed keys in a separate branch.
SKEW_SPLIT_QUERIES = (
    "measure_trend",
    "sampling_gaps",
    "rolling_mean",
    "trend_slopes",
    "measure_outliers",
    "fill_missing_measures",
    "network_indicators",
    "result_history",
)


class QueryResult(NamedTuple):
    result: DataFrame
    rows: pa.Table
    written_plans: list[str]


@pytest.fixture(scope="module")
def written_plans(spark):
    """Capture the physical plan of each DataFrame written to Parquet, keyed by query label."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans[spark.sparkContext.getLocalProperty(LABEL)].append(
            get_physical_plan(writer._df)
        )
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield plans


@pytest.fixture(scope="module")
def outcomes(request, spark, folders, written_plans):
    """Run the selected queries concurrently, since they are mostly idle on tables this small."""

    def run_query(dataset, name):
        spark.sparkContext.setLocalProperty(LABEL, f"{dataset} {name}")
        result_df = QUERIES[name](spark, folders[dataset])
        return QueryResult(
            result_df, result_df.toArrow(), written_plans[f"{dataset} {name}"]
        )

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_tests]
    unique_cases = dict.fromkeys((case["dataset"], case["name"]) for case in cases)
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in unique_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("dataset", "name"),
    [case for case in product(DATASETS, DEFINITIONS) if case != EMPTY_LOAD_CASE],
)
def test_query_matches_sql_definition(outcomes, folders, dataset, name):
    actual = outcomes[dataset, name].result().rows
    assert_matches_sql(actual, folders[dataset], DEFINITIONS[name])
    assert actual.num_rows > 0 or dataset == "empty"


@pytest.mark.parametrize("name", SKEW_SPLIT_QUERIES)
@pytest.mark.parametrize("dataset", ["skewed"])
def test_skewed_key_is_processed_separately_with_same_result(
    outcomes, folders, dataset, name
):
    result_df, actual, _ = outcomes[dataset, name].result()
    assert "Union" in get_physical_plan(result_df)
    assert_matches_sql(actual, folders[dataset], DEFINITIONS[name])


@pytest.mark.parametrize(("dataset", "name"), [EMPTY_LOAD_CASE])
def test_empty_extract_raises_empty_load_error(outcomes, dataset, name):
    with pytest.raises(EmptyLoadError):
        outcomes[dataset, name].result()


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", ["realistic"])
def test_plans_have_no_cross_joins_or_row_at_a_time_python_udfs(
    outcomes, dataset, name
):
    result_df, _, captured_plans = outcomes[dataset, name].result()
    assert captured_plans or "destination" not in signature(QUERIES[name]).parameters
    plan = "".join([get_physical_plan(result_df), *captured_plans])
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in WHOLE_ROW_PROFILE_QUERIES]
)
@pytest.mark.parametrize("dataset", ["realistic"])
def test_long_text_column_is_pruned_unless_returned(outcomes, dataset, name):
    result_df = outcomes[dataset, name].result().result
    column = "conclusion_conformite_prelevement"
    scans = [
        line
        for line in get_physical_plan(result_df).splitlines()
        if line.startswith("ReadSchema")
    ]
    assert scans and (
        column in result_df.columns or not any(column in scan for scan in scans)
    )
