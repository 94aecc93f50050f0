"""Distribution network analytics: yearly results, sampling coverage and commune connectivity.

Graphs are bipartite, linking communes to networks rather than to each other, so a network that
serves n communes adds n edges instead of n squared.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    some,
    split,
    substring_index,
    when,
)

from clearwell.functions.expressions import all_not_null
from clearwell.operators.graphs import connected_components, find_nearest_sources
from clearwell.operators.joins import join_skewed
from clearwell.operators.skew import apply_per_key_distinct
from clearwell.plans.common import (
    READING_COLUMNS,
    filter_finite_measures,
    explode_networks,
    reading_aggregates,
    sampling_year,
)
from clearwell.schema import (
    BACTERIOLOGICAL_VERDICT,
    COMMUNE,
    NETWORK_CODE,
    NETWORKS,
    PARAMETER,
    SAMPLE,
    SAMPLED_AT,
    SERIES_KEYS,
    UNIT,
)

_LINK_KEYS = (COMMUNE, NETWORK_CODE, "annee")


def aggregate_yearly_results(results: DataFrame) -> DataFrame:
    """Aggregate readings by network, parameter, unit and year, deduplicating per network."""
    group_keys = (NETWORK_CODE, PARAMETER, UNIT)
    n_readings, *measure_stats = reading_aggregates("mean", "max")
    aggregates = (
        n_readings,
        count_distinct(COMMUNE).alias("n_communes"),
        *measure_stats,
    )

    def aggregate_by_year(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys, sampling_year()).agg(*aggregates)

    network_readings = explode_networks(
        filter_finite_measures(results, *SERIES_KEYS, SAMPLED_AT), *READING_COLUMNS
    )
    return apply_per_key_distinct(network_readings, group_keys, aggregate_by_year)


def compute_sampling_coverage(
    commune_networks: DataFrame, results: DataFrame
) -> DataFrame:
    """Return the sample count and last sample time to date per listed commune, network and year."""
    sample_cols = (COMMUNE, SAMPLE, SAMPLED_AT)
    sampled = explode_networks(
        results.filter(all_not_null(*sample_cols)), *sample_cols
    ).select("*", sampling_year())
    listed = commune_networks.filter(all_not_null(*_LINK_KEYS)).select(
        *_LINK_KEYS, lit(True).alias("is_listed")
    )
    yearly_stats = (
        sampled.unionByName(listed, allowMissingColumns=True)
        .groupBy(*_LINK_KEYS)
        .agg(
            count_distinct(SAMPLE).alias("n_samples"),
            F.max(SAMPLED_AT).alias("last_in_year"),
            some("is_listed").alias("is_listed"),
        )
    )
    # Each commune-network pair now has one row per year, so window partitions are always small.
    cumulative_window = Window.partitionBy(COMMUNE, NETWORK_CODE).orderBy("annee")
    coverage = yearly_stats.withColumn(
        "last_sampled_at", F.max("last_in_year").over(cumulative_window)
    )
    return coverage.filter("is_listed").select(
        *_LINK_KEYS, "n_samples", "last_sampled_at"
    )


def assign_supply_zones(results: DataFrame) -> DataFrame:
    """Assign each commune to a supply zone, its connected component in the commune-network graph.

    A zone is identified by its lowest commune code. A commune with no networks forms its own zone.
    """
    links = results.filter(isnotnull(COMMUNE))
    links = links.select(
        COMMUNE, explode_outer(f"{NETWORKS}.code").alias(NETWORK_CODE)
    ).distinct()
    commune_node = _build_node_id(COMMUNE)
    network_node = _build_node_id(NETWORK_CODE)
    edges = links.select(
        commune_node.alias("a"), coalesce(network_node, commune_node).alias("b")
    )
    parallelism = results.sparkSession.sparkContext.defaultParallelism
    nodes = connected_components(edges, min_blocks=parallelism).select(
        _extract_commune_code("node"), "component"
    )
    zone_stats = nodes.groupBy("component").agg(
        F.min(COMMUNE).alias("zone"),
        count(COMMUNE).alias("n_communes"),
        count_if(isnull(COMMUNE)).alias("n_reseaux"),
    )
    return join_skewed(nodes.dropna(), zone_stats, ["component"]).drop("component")


def compute_failure_exposure(
    results: DataFrame, commune_networks: DataFrame
) -> DataFrame:
    """Compute each reachable commune's distance to the nearest bacteriological failure, per year.

    Two communes are one hop apart if they share a network in ``commune_networks`` for that year.
    A commune with a failure has distance 0, even if it is not listed.
    """
    year = col("annee")
    failures = results.filter(col(BACTERIOLOGICAL_VERDICT) == "N")
    failures = failures.select(COMMUNE, sampling_year()).dropna().distinct()
    sources = failures.select(
        year.alias("graph"), _build_node_id(COMMUNE, year).alias("node")
    )
    links = commune_networks.select(*_LINK_KEYS).dropna().distinct()
    edges = links.select(
        year.alias("graph"),
        _build_node_id(COMMUNE, year).alias("a"),
        _build_node_id(NETWORK_CODE, year).alias("b"),
    )
    reachable = find_nearest_sources(edges, sources).select(
        substring_index("node", ":", 1).cast("int").alias("annee"),
        _extract_commune_code("node"),
        (col("distance") / 2).cast("int").alias("hops"),
        _extract_commune_code("source").alias("nearest_source"),
    )
    return reachable.filter(isnotnull(COMMUNE))


def _build_node_id(code_col: str, year: Column | None = None) -> Column:
    """Build a ``year:type:code`` node ID, so identical commune and network codes do not collide."""
    node_type = ":c:" if code_col == COMMUNE else ":n:"
    return concat(
        lit("") if year is None else year.cast("string"), lit(node_type), code_col
    )


def _extract_commune_code(node_col: str) -> Column:
    """Extract the commune code from a node ID, or return null for a network node."""
    parts = split(node_col, ":", 3)
    return when(parts[1] == "c", parts[2]).alias(COMMUNE)
