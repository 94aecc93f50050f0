from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from clearwell.operators.skew import apply_per_key, apply_per_key_distinct
from tests.compare import get_physical_plan, collect_sorted_rows


def count_values(rows):
    return rows.distinct().groupBy("key").agg(count_distinct(col("value") % 10))


def test_non_skewed_keys_are_shuffled_once(spark):
    df = spark.range(60_000).selectExpr("id % 500 AS key", "id % 7000 AS value")
    assert get_physical_plan(count_values(df)).count("hashpartitioning") > 1
    assert (
        get_physical_plan(apply_per_key(df, ["key"], count_values)).count(
            "hashpartitioning"
        )
        == 1
    )


def test_hot_key_stays_distributed_across_partitions_even_if_null(spark):
    df = spark.range(0, 60_000, 1, 6).selectExpr(
        "if(id % 3 = 0, NULL, id % 500) AS key"
    )
    partitioned_df = apply_per_key(
        df,
        ["key"],
        lambda subset_df: subset_df.withColumn("task", spark_partition_id()),
    )
    key_stats_df = partitioned_df.groupBy("key").agg(count("*"), count_distinct("task"))
    assert collect_sorted_rows(key_stats_df) == [
        (None, 20_000, 6),
        *((key, 80, 1) for key in range(500)),
    ]


def test_partition_size_stays_bounded_for_large_input(spark, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    df = spark.range(0, 3_000_000, 1, 6).selectExpr(
        "if(id % 8 = 0, -1, id % 5000) AS key"
    )
    partitioned_df = apply_per_key(df, ["key"], lambda subset_df: subset_df)
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            partitioned_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 3_000_000 and max(partition_sizes) < 250_000


def test_colocated_hot_key_is_deduplicated_in_bounded_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    df = spark.range(0, 600_000, 1, 1).selectExpr(
        "id div 600000 AS key", "id % 500000 AS value"
    )
    partitioned_df = apply_per_key_distinct(df, ["key"], lambda subset_df: subset_df)
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            partitioned_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 500_000 and max(partition_sizes) < 250_000


def test_heavily_duplicated_row_is_isolated_and_deduplicated_ignoring_sign_of_zero(
    spark,
):
    df = spark.range(0, 60_000, 1, 6).selectExpr(
        "nullif(id % 2, 0) AS key",
        "if(id < 1000, double(id), if(id % 4 < 2, 0D, double('-0.0'))) AS value",
    )
    counts_df = apply_per_key_distinct(
        df, ["key"], lambda subset_df: subset_df.groupBy("key").count()
    )
    assert get_physical_plan(counts_df).count(") Range") == 3
    assert collect_sorted_rows(counts_df) == [(None, 500), (1, 501)]
