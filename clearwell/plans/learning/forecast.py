"""Forecast next year's median for each series using a log-scale credibility model."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expm1,
    lit,
    log1p,
    percentile_approx,
    try_divide,
    var_pop,
    when,
)

from clearwell.functions.times import utc_year
from clearwell.operators.joins import join_skewed
from clearwell.operators.quantiles import exact_quantiles
from clearwell.plans.common import apply_per_series
from clearwell.schema import MEASURE, PARAMETER, SAMPLED_AT, SERIES_KEYS, UNIT

_QUARTILES = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)}

# For Gaussian noise, the variance of the median of n values is roughly this factor * IQR^2 / n.
_MEDIAN_VARIANCE = 0.86


def backtest(results_df: DataFrame, year: int) -> DataFrame:
    """Compare each series' ``actual`` median in ``year`` with that ``predicted`` from prior years."""

    def compute_period_quartiles(readings_df: DataFrame) -> DataFrame:
        periods_df = readings_df.withColumn("is_past", utc_year(SAMPLED_AT) < year)
        return exact_quantiles(
            periods_df, [*SERIES_KEYS, "is_past"], MEASURE, _QUARTILES
        )

    valid_df = results_df.filter((col(MEASURE) >= 0) & (utc_year(SAMPLED_AT) <= year))
    quartiles_df = apply_per_series(valid_df, compute_period_quartiles)
    actual_df = quartiles_df.filter(~col("is_past")).select(
        *SERIES_KEYS, col("median").alias("actual")
    )
    return actual_df.join(
        _predict_medians(quartiles_df.filter("is_past")), list(SERIES_KEYS)
    )


def forecast(results_df: DataFrame) -> DataFrame:
    """Return the ``predicted`` median of each series, based on its full history."""
    valid_df = results_df.filter(col(MEASURE) >= 0)
    history_df = apply_per_series(
        valid_df, lambda df: exact_quantiles(df, SERIES_KEYS, MEASURE, _QUARTILES)
    )
    return _predict_medians(history_df)


def _predict_medians(history_df: DataFrame) -> DataFrame:
    """Shrink each series' median towards the cross-commune median for its parameter and unit.

    Weights are estimated per parameter and unit. A series' own median gets more weight with more
    readings, lower within-series variance and higher between-commune variance. Medians and
    quartiles make the forecast robust to outliers such as 100x scale errors.
    """
    log_median = log1p("median")
    log_iqr = log1p("q3") - log1p("q1")
    peer_stats_df = history_df.groupBy(PARAMETER, UNIT).agg(
        percentile_approx(log_median, 0.5).alias("peer_level"),
        var_pop(log_median).alias("between"),
        avg(when(col("n") > 1, log_iqr * log_iqr * _MEDIAN_VARIANCE)).alias("within"),
    )
    sampling_variance = col("within") / col("n")
    shrinkage = coalesce(
        try_divide(sampling_variance, sampling_variance + col("between")), lit(0.0)
    )
    log_prediction = (1 - shrinkage) * log_median + shrinkage * col("peer_level")
    joined_df = join_skewed(history_df, peer_stats_df, [PARAMETER, UNIT])
    return joined_df.select(*SERIES_KEYS, expm1(log_prediction).alias("predicted"))
