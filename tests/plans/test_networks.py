import re
from itertools import pairwise

from pyspark.sql.functions import spark_partition_id

from clearwell.plans.analytics import networks
from tests.compare import get_physical_plan, collect_sorted_rows


def test_readings_per_partition_are_bounded_despite_network_fan_out(spark, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    results_df = spark.range(100_000).selectExpr(
        "string(id) AS reference_analyse",
        "string(id % 3) AS code_commune",
        "string(id % 4) AS code_parametre",
        "string(id % 2) AS code_unite",
        "timestamp_seconds(id) AS date_prelevement",
        "2D AS resultat_numerique",
        "transform(sequence(0, 4), n -> named_struct('code', string(id % 100 * 5 + n))) AS reseaux",
    )
    yearly_df = networks.aggregate_yearly_results(results_df).withColumn(
        "task", spark_partition_id()
    )
    rows = collect_sorted_rows(
        yearly_df, "task", "n_readings", "n_communes", "value_mean"
    )
    assert [row[1:] for row in rows] == [(1000, 3, 2.0)] * 500
    partition_ids = [row[0] for row in rows]
    assert max(map(partition_ids.count, partition_ids)) * 1000 < 250_000


def test_large_network_readings_are_repartitioned_between_explode_and_aggregation(
    spark,
):
    results_df = spark.range(0, 60_000, 1, 1).selectExpr(
        "string(id % 30000) AS reference_analyse",
        "string(id % 3) AS code_commune",
        "'1340' AS code_parametre",
        "'U01' AS code_unite",
        "timestamp_seconds(id % 30000) AS date_prelevement",
        "double(id % 2) AS resultat_numerique",
        "transform(array('N1', 'N2', 'N1'), code -> named_struct('code', code)) AS reseaux",
    )
    yearly_df = networks.aggregate_yearly_results(results_df)
    plan_nodes = re.findall(
        r"^\(\d+\) (Generate|Exchange|HashAggregate)",
        get_physical_plan(yearly_df),
        re.MULTILINE,
    )
    assert {
        next_node for node, next_node in pairwise(plan_nodes) if node == "Generate"
    } == {"Exchange"}
    expected_values = ("1340", "U01", 1970, 30_000, 3, 0.5, 1.0)
    assert collect_sorted_rows(yearly_df) == [
        ("N1", *expected_values),
        ("N2", *expected_values),
    ]
