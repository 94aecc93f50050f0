import random
from itertools import combinations
from statistics import correlation

import pytest
from pyspark.sql.functions import greatest, least

from clearwell.operators.correlation import pairwise_correlations
from tests.compare import assert_same_rows


@pytest.mark.parametrize("matrix_cells", [1000, 20])
def test_correlations_use_pairwise_complete_observations(
    spark, settings, monkeypatch, matrix_cells
):
    monkeypatch.setattr("clearwell.operators.correlation._MATRIX_CELLS", matrix_cells)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    rng = random.Random(9)
    base = {sample_id: rng.gauss(0, 1) for sample_id in range(120)}
    variables = {
        "far": {
            sample_id: 1e9 + value + rng.random() for sample_id, value in base.items()
        },
        "first half": {
            sample_id: -value for sample_id, value in base.items() if sample_id < 60
        },
        "flat at first": {
            sample_id: 0.1 if sample_id < 60 else value
            for sample_id, value in base.items()
        },
        "rare": {
            sample_id: value for sample_id, value in base.items() if sample_id < 9
        },
        "sparse": {
            sample_id: value**2
            for sample_id, value in base.items()
            if sample_id % 8 == 0
        },
    }
    observations = [
        (sample_id, name, x)
        for name in variables
        for sample_id, x in variables[name].items()
    ]
    smaller_duplicates = [
        (sample_id, name, value - 1) for sample_id, name, value in observations[::5]
    ]
    df = spark.createDataFrame(
        observations + smaller_duplicates, "sample long, name string, value double"
    )

    expected = []
    for a, b in combinations(variables, 2):
        shared_ids = variables[a].keys() & variables[b].keys()
        x, y = (
            [variables[name][sample_id] for sample_id in shared_ids] for name in (a, b)
        )
        has_variance = len(set(x)) > 1 and len(set(y)) > 1
        if len(shared_ids) >= 10:
            expected.append(
                (a, b, len(shared_ids), correlation(x, y) if has_variance else None)
            )
    result_df = pairwise_correlations(df, "sample", ["name"], "value", min_shared=10)
    name_columns = ("a.name", "b.name")
    ordered_pairs_df = result_df.select(
        least(*name_columns), greatest(*name_columns), "n", "correlation"
    )
    assert_same_rows(ordered_pairs_df.collect(), expected)
