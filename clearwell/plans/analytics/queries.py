"""Analytics queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from clearwell.operators.rows import union_with_label
from clearwell.plans.analytics import (
    comparisons,
    conformity,
    estimates,
    networks,
    series,
)
from clearwell.sources.tables import read_table
from clearwell.storage.warehouse import Warehouse


def measure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' monthly range and mean, with the mean from 12 months earlier."""
    return series.compute_monthly_trend(read_table(spark, data_dir, "raw_results"))


def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days between consecutive samples in each scope."""
    return series.sampling_gaps(read_table(spark, data_dir, "raw_results"))


def latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest finite measure and its age for each commune and parameter."""
    return series.latest(read_table(spark, data_dir, "raw_results"))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 365-day rolling mean and maximum at each timestamp of a series."""
    return series.compute_rolling_stats(read_table(spark, data_dir, "raw_results"))


def trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual trend slope of each series sampled at least 10 times."""
    return series.compute_trend_slopes(read_table(spark, data_dir, "raw_results"))


def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers within each series, such as readings with a misplaced decimal separator."""
    return series.find_outliers(read_table(spark, data_dir, "raw_results"))


def fill_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest values for missing measures by forward-filling each series' last finite value."""
    return series.forward_fill_measures(read_table(spark, data_dir, "raw_results"))


def nonconformity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commune's periods of nonconformity and the sample time that ended each one."""
    return conformity.find_failure_episodes(read_table(spark, data_dir, "raw_results"))


def limit_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results outside the regulatory limit or guideline value, per scope and year."""
    return conformity.count_exceedances(read_table(spark, data_dir, "raw_results"))


def conformity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sample conformity rates by commune, by department and overall."""
    return conformity.compute_conformity_rates(
        read_table(spark, data_dir, "raw_results")
    )


def top_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 communes by peak value per parameter, unit and year."""
    return comparisons.rank_communes_by_peak(read_table(spark, data_dir, "raw_results"))


def results_by_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parameter's range and mean for every management unit, distributor and owner."""
    return comparisons.aggregate_by_actor(read_table(spark, data_dir, "raw_results"))


def parameter_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between parameters measured together in at least 30 samples."""
    return comparisons.compute_correlations(read_table(spark, data_dir, "raw_results"))


def network_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reading and commune counts, mean and maximum per network, parameter, unit and year."""
    return networks.aggregate_yearly_results(read_table(spark, data_dir, "raw_results"))


def network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly samples for each listed commune-network pair to identify coverage gaps."""
    return networks.compute_sampling_coverage(
        read_table(spark, data_dir, "commune_networks"),
        read_table(spark, data_dir, "raw_results"),
    )


def supply_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group communes connected through shared networks into supply zones."""
    return networks.assign_supply_zones(read_table(spark, data_dir, "raw_results"))


def exposure_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commune's network hop count to the nearest bacteriological failure, per year."""
    return networks.compute_failure_exposure(
        read_table(spark, data_dir, "raw_results"),
        read_table(spark, data_dir, "commune_networks"),
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly median, 95th and 99th percentile of each parameter and unit."""
    return estimates.estimate_measure_percentiles(
        read_table(spark, data_dir, "raw_results")
    )


def approx_sample_counts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write sample sketches for the raw table and the feed, then use them to estimate counts."""
    sketches = {
        name: estimates.build_sample_sketches(read_table(spark, data_dir, name))
        for name in ("raw_results", "result_feed")
    }
    warehouse = Warehouse(spark, destination)
    stored = warehouse.replace(
        estimates.SAMPLE_SKETCHES, union_with_label(sketches, "table_name")
    )
    return estimates.estimate_sample_counts(stored)
