"""Approximate metrics computed from sketches whose size is independent of the input size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, grouping_id, lit, percentile_approx

from clearwell.functions.expressions import all_not_null
from clearwell.operators.sketches import distinct_sketch, estimate_union_cardinality
from clearwell.plans.common import filter_finite_measures, sampling_year
from clearwell.schema import DEPARTMENT, MEASURE, PARAMETER, SAMPLE, SAMPLED_AT, UNIT

SAMPLE_SKETCHES = "sample_sketches"

_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def estimate_measure_percentiles(results: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles per parameter, unit and year."""
    estimates = percentile_approx(
        MEASURE, list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    valid_results = filter_finite_measures(results, PARAMETER, UNIT, SAMPLED_AT)
    grouped = valid_results.groupBy(PARAMETER, UNIT, sampling_year())
    return grouped.agg(
        count("*").alias("n_values"),
        *(estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)),
    )


def build_sample_sketches(results: DataFrame) -> DataFrame:
    """Compute the exact row count and a sketch of distinct samples per department and year."""
    valid_results = results.filter(all_not_null(SAMPLE, DEPARTMENT, SAMPLED_AT))
    return valid_results.groupBy(DEPARTMENT, sampling_year()).agg(
        count("*").alias("n_rows"), distinct_sketch(SAMPLE).alias("samples")
    )


def estimate_sample_counts(sketches: DataFrame) -> DataFrame:
    """Cube the sketches by department and year into row counts and distinct sample estimates."""
    # Indexed by the cube's grouping ID.
    levels = lit(["departement_year", "departement", "year", "total"])
    counts = sketches.cube(DEPARTMENT, "annee").agg(
        levels[grouping_id().cast("int")].alias("level"),
        F.sum("n_rows").alias("n_rows"),
        estimate_union_cardinality("samples").alias("approx_samples"),
    )
    return counts.select("level", DEPARTMENT, "annee", "n_rows", "approx_samples")
