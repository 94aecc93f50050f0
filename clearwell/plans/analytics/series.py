"""Time series analytics on measures. A series is keyed by commune, parameter and unit."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    isnotnull,
    regr_slope,
    some,
    struct,
    trunc,
    unix_micros,
    when,
)

from clearwell.functions.expressions import all_not_null
from clearwell.functions.measures import finite_or_null, is_missing, snap_to_zero
from clearwell.functions.times import month_number, utc_date
from clearwell.operators.joins import join_skewed
from clearwell.operators.keyed import get_max_row_per_key
from clearwell.operators.quantiles import exact_quantiles
from clearwell.operators.sequences import (
    MAX,
    SUM,
    slice_by_time,
    aggregate_trailing_window,
    with_previous_order_value,
    with_running_aggregate,
)
from clearwell.operators.skew import apply_per_key, apply_per_key_distinct
from clearwell.plans.common import (
    READING_COLUMNS,
    filter_finite_measures,
    apply_per_series,
    reading_aggregates,
)
from clearwell.schema import (
    MEASURE,
    REFERENCE,
    SAMPLED_AT,
    SCOPE_KEYS,
    SERIES_KEYS,
    UNIT,
)

_MICROS_PER_DAY = 86_400 * 10**6
_MICROS_PER_YEAR = 365.25 * _MICROS_PER_DAY


def compute_monthly_trend(results: DataFrame) -> DataFrame:
    """Compute monthly statistics per series, with the mean for the same month a year earlier."""
    month = trunc(utc_date(SAMPLED_AT), "month").alias("month_start")
    # The window runs over one row per month, so its partitions stay small even for large series.
    month_window = Window.partitionBy(*SERIES_KEYS).orderBy(month_number("month_start"))
    prior_year_mean = F.max("value_mean").over(month_window.rangeBetween(-12, -12))

    def aggregate_by_month(readings: DataFrame) -> DataFrame:
        monthly_stats = readings.groupBy(*SERIES_KEYS, month).agg(
            *reading_aggregates("min", "mean", "max")
        )
        return monthly_stats.withColumn("mean_year_before", prior_year_mean)

    return apply_per_series(results, aggregate_by_month)


def sampling_gaps(results: DataFrame) -> DataFrame:
    """Return each distinct sampling timestamp per scope, with the previous one and the gap in days."""

    def with_previous_timestamp(df: DataFrame) -> DataFrame:
        sliced = slice_by_time(df, SAMPLED_AT)
        return with_previous_order_value(sliced, SCOPE_KEYS, SAMPLED_AT, "previous_at")

    timestamps = results.select(*SCOPE_KEYS, SAMPLED_AT).filter(
        all_not_null(*SCOPE_KEYS, SAMPLED_AT)
    )
    gap_micros = unix_micros(SAMPLED_AT) - unix_micros("previous_at")
    return apply_per_key_distinct(
        timestamps, SCOPE_KEYS, with_previous_timestamp
    ).withColumn("gap_days", gap_micros / _MICROS_PER_DAY)


def latest(results: DataFrame) -> DataFrame:
    """Return each scope's latest finite measure and its age as of the table's last sampling date."""
    order_by = (SAMPLED_AT, MEASURE, REFERENCE, UNIT)
    readings = filter_finite_measures(results, *SCOPE_KEYS, SAMPLED_AT).select(
        *SCOPE_KEYS, *order_by
    )
    as_of_date = results.agg(utc_date(F.max(SAMPLED_AT))).scalar()
    age = datediff(as_of_date, utc_date(SAMPLED_AT))
    return get_max_row_per_key(readings, SCOPE_KEYS, order_by).withColumn(
        "age_days", age
    )


def compute_rolling_stats(
    results: DataFrame, lookback: timedelta = timedelta(days=365)
) -> DataFrame:
    """Compute the rolling count, mean and maximum over ``lookback`` at each timestamp of a series."""
    aggregations = {"n_readings": SUM, "total": SUM, "value_max": MAX}

    def aggregate_rolling(readings: DataFrame) -> DataFrame:
        by_timestamp = readings.groupBy(*SERIES_KEYS, SAMPLED_AT)
        timestamp_stats = by_timestamp.agg(
            *reading_aggregates("max"), F.sum(MEASURE).alias("total")
        )
        return aggregate_trailing_window(
            timestamp_stats, SERIES_KEYS, SAMPLED_AT, lookback, aggregations
        )

    mean = (col("total") / col("n_readings")).alias("value_mean")
    rolling_stats = apply_per_series(results, aggregate_rolling)
    return rolling_stats.select(
        *SERIES_KEYS, SAMPLED_AT, "n_readings", mean, "value_max"
    )


def compute_trend_slopes(results: DataFrame, min_timestamps: int = 10) -> DataFrame:
    """Compute the least-squares slope per year for each series with enough distinct timestamps."""
    years = unix_micros(SAMPLED_AT) / _MICROS_PER_YEAR

    def fit_linear_trend(readings: DataFrame) -> DataFrame:
        return readings.groupBy(*SERIES_KEYS).agg(
            *reading_aggregates("mean"),
            snap_to_zero(regr_slope(MEASURE, years)).alias("slope_per_year"),
            count_distinct(SAMPLED_AT).alias("n_instants"),
        )

    return (
        apply_per_series(results, fit_linear_trend)
        .filter(col("n_instants") >= min_timestamps)
        .drop("n_instants")
    )


def find_outliers(
    results: DataFrame, iqr_multiplier: float = 3.0, min_readings: int = 12
) -> DataFrame:
    """Return the readings more than ``iqr_multiplier`` IQRs below their series' Q1 or above its Q3.

    Quartiles are used because, unlike the mean and standard deviation, they are robust to outliers.
    Series with fewer than ``min_readings`` readings or a zero interquartile range (IQR) are skipped.
    """
    quartiles = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    q1 = col("q1")
    q3 = col("q3")
    measure = col(MEASURE)
    series_quartiles = apply_per_series(
        results, lambda df: exact_quantiles(df, SERIES_KEYS, MEASURE, quartiles)
    )
    eligible_series = series_quartiles.filter((col("n") >= min_readings) & (q3 > q1))
    joined = join_skewed(
        filter_finite_measures(results, *SERIES_KEYS, SAMPLED_AT),
        eligible_series,
        SERIES_KEYS,
    )
    is_outlier = (measure > q3 + iqr_multiplier * (q3 - q1)) | (
        measure < q1 - iqr_multiplier * (q3 - q1)
    )
    return joined.filter(is_outlier).select(*READING_COLUMNS, *quartiles).distinct()


def forward_fill_measures(results: DataFrame) -> DataFrame:
    """Return the rows with a missing measure, forward-filled from their series' last finite one.

    Only strictly earlier timestamps are used, and ties are broken by the highest measure.
    ``filled_from`` holds the source timestamp, which shows how stale the filled value is.
    """
    key_columns = (*SERIES_KEYS, SAMPLED_AT)
    is_measure_missing = is_missing(results.schema[MEASURE])
    fill_struct = struct(col(SAMPLED_AT).alias("filled_from"), "filled_value")
    fill_candidate = when(isnotnull("filled_value"), fill_struct)

    def forward_fill(df: DataFrame) -> DataFrame:
        per_timestamp = df.groupBy(*key_columns).agg(
            F.max(finite_or_null(MEASURE)).alias("filled_value"),
            some(is_measure_missing).alias("wanted"),
        )
        sliced = slice_by_time(per_timestamp, SAMPLED_AT)
        return with_running_aggregate(
            sliced, SERIES_KEYS, SAMPLED_AT, "last_known", fill_candidate, MAX
        ).filter("wanted")

    keyed_results = results.filter(all_not_null(*key_columns))
    filled = join_skewed(
        keyed_results.filter(is_measure_missing),
        apply_per_key(keyed_results, SERIES_KEYS, forward_fill),
        key_columns,
    )
    return filled.select(REFERENCE, *key_columns, "last_known.*")
