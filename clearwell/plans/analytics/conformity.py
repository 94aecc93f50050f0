"""Conformity of results with quality limits, by sample, by commune and over time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    some,
    struct,
    try_divide,
)

from clearwell.functions.expressions import all_not_null
from clearwell.functions.text import lower_bound, upper_bound
from clearwell.operators.sequences import find_consecutive_runs, slice_by_time
from clearwell.plans.common import (
    fails_limits,
    filter_finite_measures,
    aggregate_by_sample,
    sampling_year,
)
from clearwell.schema import (
    COMMUNE,
    DEPARTMENT,
    MEASURE,
    REFERENCE,
    SAMPLED_AT,
    SCOPE_KEYS,
)

# A parameter's regulatory limit and guideline value, both stored as strings.
_THRESHOLD_COLUMNS = {
    "limite": "limite_qualite_parametre",
    "reference": "reference_qualite_parametre",
}


def find_failure_episodes(results: DataFrame) -> DataFrame:
    """Return each run of consecutive failures per commune and the next conforming timestamp.

    A timestamp fails if any of its rows fails. Waived or unmeasured timestamps neither end nor
    extend an episode. ``cleared_at`` is null for ongoing episodes.
    """
    evaluated = results.select(
        COMMUNE, SAMPLED_AT, fails_limits().alias("fails")
    ).dropna()
    by_timestamp = evaluated.groupBy(COMMUNE, SAMPLED_AT).agg(
        some("fails").alias("fails")
    )
    runs = find_consecutive_runs(
        slice_by_time(by_timestamp, SAMPLED_AT), [COMMUNE], SAMPLED_AT, "fails"
    )
    return runs.filter("fails").select(
        COMMUNE,
        col("first").alias("started_at"),
        col("last").alias("last_bad_at"),
        col("following").alias("cleared_at"),
        col("length").alias("n_instants"),
    )


def count_exceedances(results: DataFrame) -> DataFrame:
    """Count evaluated and out-of-bounds results per threshold type, scope and year.

    Bounds are inclusive and are parsed from each row's threshold text, without unit conversion.
    Duplicate results are counted once.
    """
    result_cols = (*SCOPE_KEYS, REFERENCE, SAMPLED_AT, MEASURE)
    threshold_cols = [
        col(column).alias(kind) for kind, column in _THRESHOLD_COLUMNS.items()
    ]
    unpivoted = filter_finite_measures(results, *SCOPE_KEYS, SAMPLED_AT).unpivot(
        result_cols, threshold_cols, "kind", "text"
    )
    bounds = struct(
        lower_bound("text").alias("lower"), upper_bound("text").alias("upper")
    )
    with_bounds = unpivoted.filter(isnotnull("text")).select(
        "kind", *result_cols, inline(array(bounds))
    )
    deduplicated = with_bounds.dropna("all", subset=["lower", "upper"]).distinct()

    is_out_of_bounds = (col(MEASURE) < col("lower")) | (col(MEASURE) > col("upper"))
    counts = deduplicated.groupBy("kind", *SCOPE_KEYS, sampling_year()).agg(
        count("*").alias("n_judged"), count_if(is_out_of_bounds).alias("n_outside")
    )
    return counts.withColumn("outside_share", col("n_outside") / col("n_judged"))


def compute_conformity_rates(results: DataFrame) -> DataFrame:
    """Compute yearly sample counts and conformity rates by commune, by department and overall.

    Each sample is assigned to one commune, department and year, so totals reconcile across levels.
    Samples without a verdict are counted but excluded from the rate.
    """
    samples = aggregate_by_sample(
        results, {"fails": (some, fails_limits())}, (COMMUNE, DEPARTMENT)
    )
    valid_samples = samples.filter(all_not_null(COMMUNE, DEPARTMENT, "sampled_at"))
    level_cols = [
        col(COMMUNE).alias("commune"),
        col(DEPARTMENT).alias("departement"),
        lit("all").alias("total"),
    ]
    by_level = valid_samples.unpivot(
        [sampling_year("sampled_at"), "fails"], level_cols, "level", "zone"
    )
    counts = by_level.groupBy("level", "zone", "annee").agg(
        count("*").alias("n_samples"),
        count_if("fails").alias("n_failing"),
        count_if(~col("fails")).alias("n_conforming"),
    )
    n_evaluated = col("n_conforming") + col("n_failing")
    return counts.withColumn("conformity_rate", try_divide("n_conforming", n_evaluated))
