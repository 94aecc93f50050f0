"""Cluster communes by their water quality profile."""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from clearwell.operators.joins import join_skewed
from clearwell.operators.quantiles import exact_quantiles
from clearwell.operators.sequences import SUM, slice_by_range, with_running_aggregate
from clearwell.plans.common import get_distinct_readings
from clearwell.schema import COMMUNE, MEASURE, PARAMETER
from clearwell.session import run_concurrently
from clearwell.storage.scratch import materialize

PROFILE_PARAMETERS = ("1340", "7102", "7103")

# K-means can converge to a poor local optimum, so keep the lowest-cost model of several runs.
_NUM_RESTARTS = 3


def cluster(
    results_df: DataFrame,
    parameters: Sequence[str] = PROFILE_PARAMETERS,
    n_clusters: int = 5,
) -> DataFrame:
    """Return the medians and ``cluster`` of each commune with readings for all ``parameters``.

    Features are the percentile ranks of the medians, so neither units nor outliers dominate the
    clustering. Cluster IDs follow the sort order of the centroids.
    """
    median_columns = {code: f"median_{code}" for code in parameters}
    communes_df = materialize(_compute_commune_medians(results_df, median_columns))
    n_communes = communes_df.count()
    if n_communes == 0:
        return communes_df.withColumn("cluster", lit(0))

    features_df = materialize(
        _with_rank_features(communes_df, list(median_columns.values()), n_communes)
    )
    fit_tasks = (
        partial(KMeans(k=n_clusters, seed=seed).fit, features_df)
        for seed in range(_NUM_RESTARTS)
    )
    model = min(
        run_concurrently(results_df.sparkSession, fit_tasks),
        key=lambda candidate: candidate.summary.trainingCost,
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    cluster_id = cluster_ids[col("prediction")].alias("cluster")
    return model.transform(features_df).select(*communes_df.columns, cluster_id)


def _compute_commune_medians(
    results_df: DataFrame, median_columns: dict[str, str]
) -> DataFrame:
    readings_df = get_distinct_readings(
        results_df.filter(col(PARAMETER).isin(*median_columns))
    )
    medians_df = exact_quantiles(
        readings_df, [COMMUNE, PARAMETER], MEASURE, {"median": Fraction(1, 2)}
    )
    pivot_exprs = (
        F.max(when(col(PARAMETER) == code, col("median"))).alias(name)
        for code, name in median_columns.items()
    )
    return medians_df.groupBy(COMMUNE).agg(*pivot_exprs).dropna()


def _with_rank_features(
    communes_df: DataFrame, feature_columns: list[str], n_communes: int
) -> DataFrame:
    """Add a ``features`` vector: per column, the fraction of communes with an equal or lower value."""
    unpivoted_df = communes_df.unpivot(COMMUNE, feature_columns, "axis", "value")
    value_counts_df = slice_by_range(
        unpivoted_df.groupBy("axis", "value").count(), ["axis"], "value"
    )
    ranks_df = with_running_aggregate(
        value_counts_df, ["axis"], "value", "n_below", col("count"), SUM
    )
    percentiles_df = ranks_df.withColumn(
        "share", (col("n_below") + col("count")) / n_communes
    )

    def pivot_feature(name: str, value_column: str) -> Column:
        return F.max(when(col("axis") == name, col(value_column))).alias(name)

    by_commune = join_skewed(unpivoted_df, percentiles_df, ["axis", "value"]).groupBy(
        COMMUNE
    )
    features = array_to_vector(
        array(*(pivot_feature(name, "share") for name in feature_columns))
    ).alias("features")
    return by_commune.agg(
        *(pivot_feature(name, "value") for name in feature_columns), features
    )
