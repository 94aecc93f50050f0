"""Validity history of results and distributors, and arrival delay statistics."""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, lit, struct

from clearwell.functions.text import clean_text
from clearwell.functions.times import utc_date
from clearwell.operators.quantiles import exact_quantiles
from clearwell.operators.sequences import (
    SUM,
    find_consecutive_runs,
    slice_by_range,
    slice_by_time,
    unsliced,
    with_running_aggregate,
)
from clearwell.operators.skew import apply_per_key_distinct
from clearwell.plans.refresh.feed import DELIVERY_ORDER
from clearwell.schema import COMMUNE, PARAMETER, REFERENCE, RESULT_TEXT, SAMPLED_AT

_DISTRIBUTOR = "nom_distributeur"
_DELAY_QUANTILES = {
    "median_days": Fraction(1, 2),
    "p95_days": Fraction(19, 20),
    "max_days": Fraction(1),
}


def build_result_versions(feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each analysis's result, with one numbered row per version.

    Consecutive deliveries of the same result share a version, but reverting to an earlier result
    starts a new one. ``valid_to`` is null for the current version.
    """
    keys = [REFERENCE]

    def number_versions(df: DataFrame, slice_fn: Callable[..., DataFrame]) -> DataFrame:
        runs = find_consecutive_runs(
            slice_fn(df, keys, "arrival"), keys, "arrival", RESULT_TEXT
        )
        return with_running_aggregate(
            slice_fn(runs, keys, "first"), keys, "first", "n_earlier", lit(1), SUM
        )

    arrival = struct(*DELIVERY_ORDER).alias("arrival")
    deliveries = feed.filter(isnotnull(REFERENCE)).select(
        REFERENCE, RESULT_TEXT, arrival
    )
    # Any number of deliveries can share a timestamp, so slicing by time would not split a skewed key.
    regular_fn, skewed_fn = (
        partial(number_versions, slice_fn=slice_fn)
        for slice_fn in (unsliced, slice_by_range)
    )
    return apply_per_key_distinct(deliveries, keys, regular_fn, skewed_fn).select(
        REFERENCE,
        (col("n_earlier") + 1).cast("int").alias("version"),
        RESULT_TEXT,
        "first.delivery_id",
        col("first.received_at").alias("valid_from"),
        col("following.received_at").alias("valid_to"),
        col("length").alias("n_deliveries"),
    )


def build_distributor_periods(results: DataFrame) -> DataFrame:
    """Return the contiguous periods in which a commune's samples have the same distributor.

    A distributor that reappears starts a new period. If rows with the same timestamp disagree, the
    name that sorts last is used.
    """
    distributor = clean_text(_DISTRIBUTOR).alias(_DISTRIBUTOR)
    samples = results.select(COMMUNE, SAMPLED_AT, distributor).dropna()
    per_timestamp = samples.groupBy(COMMUNE, SAMPLED_AT).agg(
        F.max(_DISTRIBUTOR).alias(_DISTRIBUTOR)
    )
    return find_consecutive_runs(
        slice_by_time(per_timestamp, SAMPLED_AT), [COMMUNE], SAMPLED_AT, _DISTRIBUTOR
    ).select(
        COMMUNE,
        col("first").alias("valid_from"),
        col("following").alias("valid_to"),
        _DISTRIBUTOR,
        col("length").alias("n_instants"),
    )


def compute_arrival_delays(feed: DataFrame, results: DataFrame) -> DataFrame:
    """Compute per-parameter quantiles of the delay from sampling to first delivery.

    Delays are in UTC calendar days and cover only analyses that are not stored yet. Corrections are
    excluded because they do not indicate how late a new result can arrive.
    """
    by_analysis = feed.filter(isnotnull(REFERENCE)).groupBy(REFERENCE)
    first_deliveries = by_analysis.agg(
        F.min(struct(*DELIVERY_ORDER, PARAMETER, SAMPLED_AT)).alias("first")
    )
    new_analyses = first_deliveries.join(
        results.select(REFERENCE).distinct(), REFERENCE, "left_anti"
    ).select("first.*")
    delay = datediff(utc_date("received_at"), utc_date(SAMPLED_AT))
    delays = new_analyses.select(PARAMETER, delay.alias("days")).dropna()
    quantiles = exact_quantiles(delays, [PARAMETER], "days", _DELAY_QUANTILES)
    return quantiles.withColumnRenamed("n", "n_analyses")
