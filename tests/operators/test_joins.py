import pytest
from pyspark.sql import functions as F

from clearwell.operators.joins import join_skewed, split_by_bloom_filter, where_id_in
from tests.compare import get_physical_plan, collect_sorted_rows


def test_join_skewed_splits_hot_key_unlike_regular_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    ids_df = spark.range(0, 60_000, 1, 8)
    df = ids_df.selectExpr("if(id % 3 = 0, 0, id % 500) AS key", "md5(string(id)) AS x")
    key_counts_df = df.groupBy("key").count()
    regular_join_df, skew_join_df = (
        joined_df.groupBy("key").agg(F.max("x"), F.max("count"))
        for joined_df in (
            df.join(key_counts_df, "key"),
            join_skewed(df, key_counts_df, ["key"]),
        )
    )
    assert sorted(skew_join_df.collect()) == sorted(regular_join_df.collect())
    assert "skew=true" in get_physical_plan(skew_join_df)
    assert "skew=true" not in get_physical_plan(regular_join_df)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(6, True), (5, False)])
def test_packed_ids_are_broadcast_only_within_limit(
    spark, settings, limit, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_ids = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1]
    df, lookup_df = (
        spark.createDataFrame([(row_id,) for row_id in ids], "id long")
        for ids in (
            [*lookup_ids, 63, None, -63, -2, 1, 62, 65, 128],
            [*lookup_ids, 0, None],
        )
    )
    filtered_df = where_id_in(df, lookup_df, "id", limit)
    assert collect_sorted_rows(filtered_df) == [
        (row_id,) for row_id in sorted([*lookup_ids, 63])
    ]
    assert ("BroadcastHashJoin" in get_physical_plan(filtered_df)) == is_broadcast


def test_bloom_filter_split_preserves_rows_without_false_negatives_even_when_saturated(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(20_000).selectExpr("id", "nullif(string(id DIV 2), '1') AS key")
    lookup_df = spark.range(0, 10_000, 10).selectExpr("string(id) AS key")
    for options, max_candidates in (({}, 2_500), ({"sieve_words": 2}, 20_000)):
        candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, **options)
        candidates = collect_sorted_rows(candidates_df)
        assert (
            sorted(candidates + collect_sorted_rows(unmatched_df))
            == collect_sorted_rows(df)
            and len(candidates) <= max_candidates
        )
        assert {row_id for row_id in range(20_000) if row_id % 20 < 2} <= dict(
            candidates
        ).keys()
        assert "SortMergeJoin" not in get_physical_plan(candidates_df)
    assert [
        split_df.count() for split_df in split_by_bloom_filter(df, lookup_df.limit(0))
    ] == [0, 20_000]
