"""Machine learning jobs that read from a directory of input tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from clearwell.plans.learning import forecast, profiles, risk
from clearwell.sources.tables import read_table


def predict_nonconformity(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Score the failure risk of samples from ``year`` onwards, training on earlier samples."""
    cutoff = datetime(year, 1, 1, tzinfo=UTC)
    return risk.score_samples(read_table(spark, data_dir, "raw_results"), cutoff)


def forecast_measures(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Forecast each series' median for ``year`` from prior years, alongside the actual median."""
    return forecast.backtest(read_table(spark, data_dir, "raw_results"), year)


def cluster_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group communes into five clusters using their medians for three routine parameters."""
    return profiles.cluster(read_table(spark, data_dir, "raw_results"))
