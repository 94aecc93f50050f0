"""Comparisons across communes, actors and parameters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    isnotnull,
    least,
    row_number,
    struct,
)

from clearwell.functions.measures import snap_to_zero
from clearwell.functions.text import clean_text
from clearwell.operators.correlation import pairwise_correlations
from clearwell.plans.common import (
    filter_finite_measures,
    reading_aggregates,
    sampling_year,
)
from clearwell.schema import (
    ACTOR_ROLES,
    COMMUNE,
    MEASURE,
    PARAMETER,
    REFERENCE,
    SAMPLE,
    SAMPLED_AT,
    SERIES_KEYS,
    UNIT,
)


def rank_communes_by_peak(results: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top communes by peak value per parameter, unit and year, with peak timestamps."""
    # Minimizing (-measure, timestamp) selects the maximum, breaking ties by earliest timestamp.
    peak = F.min(struct(-col(MEASURE), SAMPLED_AT, MEASURE))
    peaks = (
        filter_finite_measures(results, *SERIES_KEYS, SAMPLED_AT)
        .groupBy(*SERIES_KEYS, sampling_year())
        .agg(peak[MEASURE].alias("value_max"), peak[SAMPLED_AT].alias("peak_at"))
    )
    # Spark also applies the rank filter before the shuffle, so no task has to hold a whole group.
    rank_window = Window.partitionBy(PARAMETER, UNIT, "annee").orderBy(
        desc("value_max"), COMMUNE
    )
    ranked = peaks.withColumn("position", row_number().over(rank_window))
    return ranked.filter(col("position") <= top_n).select(
        PARAMETER, UNIT, "annee", "position", COMMUNE, "value_max", "peak_at"
    )


def aggregate_by_actor(results: DataFrame) -> DataFrame:
    """Aggregate measures for each management unit, distributor and owner, by parameter and unit.

    Names are only trimmed, so spelling variants count as different actors. Results are
    deduplicated per actor.
    """
    actor_cols = [
        clean_text(column).alias(role) for role, column in ACTOR_ROLES.items()
    ]
    reading_cols = (PARAMETER, UNIT, REFERENCE, SAMPLED_AT, MEASURE)
    by_role = filter_finite_measures(results, PARAMETER, UNIT).unpivot(
        reading_cols, actor_cols, "role", "actor"
    )
    deduplicated = by_role.filter(isnotnull("actor")).distinct()
    aggregates = reading_aggregates("min", "mean", "max")
    return deduplicated.groupBy("role", "actor", PARAMETER, UNIT).agg(*aggregates)


def compute_correlations(results: DataFrame, min_samples: int = 30) -> DataFrame:
    """Compute pairwise parameter correlations by unit, over the samples that contain both."""
    valid_results = filter_finite_measures(results, SAMPLE, PARAMETER, UNIT)
    pairs = pairwise_correlations(
        valid_results, SAMPLE, [PARAMETER, UNIT], MEASURE, min_samples
    )
    first = least("a", "b")
    second = greatest("a", "b")
    return pairs.filter(first[PARAMETER] != second[PARAMETER]).select(
        first[PARAMETER].alias("parametre_a"),
        first[UNIT].alias("unite_a"),
        second[PARAMETER].alias("parametre_b"),
        second[UNIT].alias("unite_b"),
        col("n").alias("n_samples"),
        snap_to_zero(col("correlation")).alias("correlation"),
    )
