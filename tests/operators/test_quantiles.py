import random
from fractions import Fraction
from math import ceil, nextafter

import pytest

from clearwell.operators.quantiles import BINS, exact_quantiles
from tests.compare import collect_sorted_rows

QUANTILES = {f"p{percent}": Fraction(percent, 100) for percent in (25, 50, 95, 100)}


@pytest.mark.parametrize("bins", [BINS, 16])
def test_quantiles_match_full_sort(spark, bins):
    rng = random.Random(5)
    groups = {
        "adjacent": [7.0, nextafter(7.0, 8), nextafter(7.0, 8, steps=2), 7.00001],
        "extreme": [-1.7e308, -1.0, -5e-324, 0.0, 5e-324, 1e-300, 1.7e308],
        "lone": [3.0],
        "narrow": [rng.gauss(7.2, 0.0001) for _ in range(1000)],
        "signed": [rng.gauss(0, 50) for _ in range(500)],
        "tied": [float(rng.randrange(3)) for _ in range(20)],
    }
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )
    assert collect_sorted_rows(exact_quantiles(df, ["key"], "x", QUANTILES, bins)) == [
        (
            key,
            len(values),
            *(sorted(values)[ceil(q * len(values)) - 1] for q in QUANTILES.values()),
        )
        for key, values in groups.items()
    ]


def test_rejects_zero_quantile(spark):
    with pytest.raises(ValueError, match="above 0"):
        exact_quantiles(spark.range(1), ["id"], "id", {"none": Fraction(0)})
