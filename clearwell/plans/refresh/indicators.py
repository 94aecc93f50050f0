"""Full rebuild and incremental, per-group refresh of the yearly indicators table."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from clearwell.operators.joins import join_skewed
from clearwell.operators.rows import where_in
from clearwell.plans.common import (
    READING_COLUMNS,
    filter_finite_measures,
    reading_aggregates,
    get_distinct_readings,
    sampling_year,
)
from clearwell.plans.refresh.feed import DELIVERY_ORDER, newer_deliveries
from clearwell.schema import REFERENCE, SAMPLED_AT, SERIES_KEYS
from clearwell.storage.scratch import materialize, release
from clearwell.storage.warehouse import Transaction, Warehouse

YEARLY_INDICATORS = "yearly_indicators"
# The latest delivered reading of each analysis that has been applied to the indicators.
APPLIED_READINGS = "indicator_deliveries"

_GROUP_KEYS = (*SERIES_KEYS, "annee")


def yearly_indicators(results: DataFrame) -> DataFrame:
    """Compute the reading count, mean and maximum for each series and year."""
    return (
        get_distinct_readings(results)
        .groupBy(*SERIES_KEYS, sampling_year())
        .agg(*reading_aggregates("mean", "max"))
    )


def rebuild_indicators(results: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the indicators from a full load and clear the record of applied deliveries."""
    with warehouse.transaction() as txn:
        txn.drop(APPLIED_READINGS)
        return txn.replace(YEARLY_INDICATORS, yearly_indicators(results))


def refresh(results: DataFrame, feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply the deliveries in ``feed`` to the indicators that were built from ``results``.

    The feed may be complete or incremental, in any order. Deliveries that were already applied or
    superseded are ignored, and nothing is written if none remain.
    """
    deliveries = feed.select(*READING_COLUMNS, *DELIVERY_ORDER)
    with warehouse.transaction() as txn:
        txn.declare(APPLIED_READINGS, deliveries.schema)
        updates = materialize(newer_deliveries(deliveries, txn.table(APPLIED_READINGS)))
        if not updates.isEmpty():
            _recompute_affected_groups(results.select(*READING_COLUMNS), updates, txn)
    release(updates)
    return warehouse.table(YEARLY_INDICATORS)


def _recompute_affected_groups(
    results: DataFrame, updates: DataFrame, txn: Transaction
) -> None:
    """Recompute each group that gains or loses a reading, since max is not an invertible aggregate."""
    existing = results.union(txn.table(APPLIED_READINGS).select(*READING_COLUMNS))
    versions = where_in(existing, updates.select(REFERENCE)).union(
        updates.select(*READING_COLUMNS)
    )
    affected_groups = filter_finite_measures(versions, *SERIES_KEYS, SAMPLED_AT).select(
        *SERIES_KEYS, sampling_year()
    )
    affected_groups = materialize(affected_groups.distinct())
    years = [year for (year,) in affected_groups.select("annee").distinct().collect()]
    txn.upsert(APPLIED_READINGS, updates, [REFERENCE])

    def filter_affected(df: DataFrame) -> DataFrame:
        with_year = df.filter(_sampling_years_predicate(years)).select(
            *READING_COLUMNS, sampling_year()
        )
        return join_skewed(with_year, affected_groups, _GROUP_KEYS, "left_semi")

    applied = txn.table(APPLIED_READINGS)
    unchanged = join_skewed(
        filter_affected(results), applied.select(REFERENCE), [REFERENCE], "left_anti"
    )
    current = unchanged.unionByName(filter_affected(applied))
    txn.swap(YEARLY_INDICATORS, affected_groups, yearly_indicators(current))
    release(affected_groups)


def _sampling_years_predicate(years: list[int]) -> Column:
    """Build a filter with one date range per run of consecutive years, to allow row group pruning."""

    def start_of_year(year: int) -> Column:
        return expr(f"make_timestamp({year}, 1, 1, 0, 0, 0, 'UTC')")

    starts = sorted(year for year in years if year - 1 not in years)
    ends = sorted(year + 1 for year in years if year + 1 not in years)
    date = col(SAMPLED_AT)
    range_filters = (
        (date >= start_of_year(start)) & (date < start_of_year(end))
        for start, end in zip(starts, ends)
    )
    return reduce(or_, range_filters, lit(False))
