"""Predict the probability that a sample breaches its limits from features known before analysis."""

from datetime import datetime
from math import tau

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    cos,
    count,
    count_if,
    expr,
    lit,
    log,
    sin,
    some,
)

from clearwell.functions.expressions import all_not_null
from clearwell.functions.times import month_number, utc_date
from clearwell.operators.joins import join_skewed
from clearwell.plans.common import is_failure, aggregate_by_sample
from clearwell.schema import (
    BACTERIOLOGICAL_VERDICT,
    CHEMICAL_VERDICT,
    COMMUNE,
    PARAMETER,
    SAMPLE,
)
from clearwell.storage.scratch import materialize

_VERDICT_COLUMNS = {"bact": BACTERIOLOGICAL_VERDICT, "pc": CHEMICAL_VERDICT}

# Window start offsets, in months, for a commune's failure history: all time and the last year.
_LOOKBACKS = (Window.unboundedPreceding, -12)

# Pseudocounts that smooth the failure rate of rarely sampled communes towards the typical rate.
_PRIOR_FAILED, _PRIOR_PASSED = 0.25, 4.0

# The parameters to be analysed are feature-hashed into a bitmask stored in one long.
_PARAMETER_BITS = 64

_REGULARISATION = 0.02


def score_samples(results_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit a logistic regression on samples before ``cutoff`` and predict ``risk`` for the rest.

    Features are the season, the parameters to be analysed and the commune's verdicts in earlier
    months. A sample's own results are never used as features; ``label`` is returned for evaluation.
    """
    examples_df = materialize(
        _build_labeled_examples(materialize(_prepare_samples(results_df)))
    )
    training_df = examples_df.filter(col("sampled_at") < cutoff)
    scoring_df = examples_df.filter(col("sampled_at") >= cutoff)

    n_samples, n_failed = training_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if n_failed in (0, n_samples):
        base_rate = (n_failed + _PRIOR_FAILED) / (
            n_samples + _PRIOR_FAILED + _PRIOR_PASSED
        )
        return scoring_df.select(SAMPLE, "label", lit(base_rate).alias("risk"))
    model = LogisticRegression(regParam=_REGULARISATION, tol=1e-4).fit(training_df)
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(scoring_df).select(SAMPLE, "label", risk)


def _prepare_samples(results_df: DataFrame) -> DataFrame:
    parameter_bit = expr(f"shiftleft(1L, pmod(hash({PARAMETER}), {_PARAMETER_BITS}))")
    failure_aggs = {
        name: (some, is_failure(verdict)) for name, verdict in _VERDICT_COLUMNS.items()
    }
    samples_df = aggregate_by_sample(
        results_df, {"parameters": (bit_or, parameter_bit), **failure_aggs}
    )
    valid_df = samples_df.filter(all_not_null(COMMUNE, "sampled_at"))
    return valid_df.withColumn("month", month_number(utc_date("sampled_at")))


def _build_labeled_examples(samples_df: DataFrame) -> DataFrame:
    month_angle = col("month") * (tau / 12)
    sample_features = array(
        sin(month_angle), cos(month_angle), log(bit_count("parameters"))
    )
    bits_sql = ", ".join(f"getbit(parameters, {bit})" for bit in range(_PARAMETER_BITS))
    parameter_features = expr(f"array({bits_sql})").cast("array<double>")
    return join_skewed(
        samples_df, _compute_historical_log_odds(samples_df), [COMMUNE, "month"]
    ).select(
        SAMPLE,
        "sampled_at",
        (col("bact") | col("pc")).cast("int").alias("label"),
        array_to_vector(concat("record", sample_features, parameter_features)).alias(
            "features"
        ),
    )


def _compute_historical_log_odds(samples_df: DataFrame) -> DataFrame:
    """Compute the log-odds of each failure type over strictly earlier months, by commune and month."""
    monthly_counts_df = samples_df.groupBy(COMMUNE, "month").agg(
        count("*").alias("n_samples"),
        *(count_if(name).alias(name) for name in _VERDICT_COLUMNS),
    )

    def compute_log_odds(failure_column: str, start: int) -> Column:
        lookback_window = (
            Window.partitionBy(COMMUNE).orderBy("month").rangeBetween(start, -1)
        )
        n_failed, n_samples = (
            coalesce(F.sum(name).over(lookback_window), lit(0))
            for name in (failure_column, "n_samples")
        )
        return log((n_failed + _PRIOR_FAILED) / (n_samples - n_failed + _PRIOR_PASSED))

    history_features = array(
        *(
            compute_log_odds(name, start)
            for name in _VERDICT_COLUMNS
            for start in _LOOKBACKS
        )
    )
    return monthly_counts_df.select(COMMUNE, "month", history_features.alias("record"))
