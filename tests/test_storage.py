import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, count_distinct, lit, when

from clearwell.storage import compaction
from clearwell.storage.compaction import compact
from clearwell.storage.scratch import materialize, release, new_scratch_folder
from clearwell.storage.warehouse import (
    ConcurrentCommitError,
    ExpirationReport,
    UnknownTableError,
    UnknownVersionError,
    Warehouse,
)
from tests.compare import collect_sorted_rows


def ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df, "id")]


def test_new_session_reads_latest_version_and_existing_reader_keeps_snapshot(
    spark, warehouse
):
    original_df = warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", spark.range(7, 9))
    new_session = spark.newSession()
    Warehouse(new_session, str(warehouse.root)).register_views()
    assert ids(new_session.sql("SELECT * FROM numbers")) == [7, 8]
    assert ids(original_df) == [0, 1, 2]


def test_failed_write_rolls_back_transaction(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="disk on fire"), warehouse.transaction() as txn:
        txn.replace("others", spark.range(1))
        txn.replace(
            "numbers", spark.range(9).filter("id < 8 OR raise_error('disk on fire')")
        )
    assert ids(warehouse.table("numbers")) == [0, 1]
    with pytest.raises(UnknownTableError):
        warehouse.table("others")


def test_second_concurrent_commit_to_same_table_is_rejected(spark, warehouse):
    with pytest.raises(ConcurrentCommitError), warehouse.transaction() as txn:
        txn.append("numbers", spark.range(1))
        warehouse.replace("numbers", spark.range(5, 6))
    assert ids(warehouse.table("numbers")) == [5]


def test_concurrent_writers_of_different_tables_both_succeed(spark, warehouse):
    warehouse.replace("obsolete", spark.range(1))
    with warehouse.transaction() as txn:
        txn.append("numbers", spark.range(1))
        txn.drop("obsolete")
        warehouse.replace("others", spark.range(1))
    assert warehouse.snapshot().names() == ["numbers", "others"]


def test_compaction_preserves_rows_and_reduces_file_count(spark, warehouse):
    before_df = warehouse.replace(
        "numbers", spark.range(0, 40, 1, 20).selectExpr("id % 7 AS id")
    )
    sizes = compact(warehouse, "numbers", ["id"])
    after_df = warehouse.table("numbers")
    assert after_df.columns == ["id"] and ids(after_df) == ids(before_df)
    assert [(size.n_files, size.n_rows) for size in sizes] == [(20, 40), (1, 40)]


def test_compaction_splits_only_large_groups_and_is_idempotent(spark, warehouse):
    key = "if(id % 3 = 0, NULL, id % 200) AS key"
    warehouse.replace(
        "numbers", spark.range(30_000).selectExpr("id", key, "md5(string(id)) AS x")
    )
    with warehouse.transaction() as txn:
        txn.delete("numbers", spark.range(10))
    _, after = compact(warehouse, "numbers", ["key"], target_bytes=120_000)
    assert after.n_rows == 29_990 and 80_000 < after.n_bytes / after.n_files < 160_000
    file_counts_df = (
        warehouse.table("numbers")
        .groupBy("key")
        .agg(count_distinct("_metadata.file_path"))
    )
    assert [
        key for key, n_files in collect_sorted_rows(file_counts_df) if n_files > 1
    ] == [None]

    version = warehouse.snapshot().version
    assert compact(warehouse, "numbers", ["key"], target_bytes=120_000) == (
        after,
        after,
    )
    assert warehouse.snapshot().version == version


def test_compaction_is_not_committed_on_row_count_mismatch(
    spark, warehouse, monkeypatch
):
    warehouse.replace("numbers", spark.range(3))
    monkeypatch.setattr(compaction, "_clustered", lambda df, *_: df.limit(2))
    with pytest.raises(compaction.RowCountError):
        compact(warehouse, "numbers", ["id"])
    assert ids(warehouse.table("numbers")) == [0, 1, 2]


def test_upsert_does_not_rewrite_existing_files(spark, warehouse):
    before_df = warehouse.replace(
        "numbers", spark.range(0, 9, 1, 3).withColumn("age", lit("old"))
    )
    with warehouse.transaction() as txn:
        txn.upsert("numbers", spark.range(8, 10).withColumn("age", lit("new")), ["id"])
    after_df = warehouse.table("numbers")
    assert collect_sorted_rows(after_df) == [
        (row_id, "old" if row_id < 8 else "new") for row_id in range(10)
    ]
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())


def test_repeated_merges_on_different_keys_compact_into_few_layers(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), dataset="folded")
    rng = random.Random(1)
    expected = []
    for step in range(19):
        start = rng.randrange(30)
        df = spark.range(start, start + 4, 1, 1).selectExpr(
            "id", "id % 9 AS lot", f"{step} AS step"
        )
        new_rows = [(row_id, row_id % 9, step) for row_id in range(start, start + 4)]
        key_index = rng.choice([0, 0, 1])
        with warehouse.transaction() as txn:
            if step % 7 == 5:
                txn.delete("numbers", df.select(df.columns[key_index]))
            else:
                txn.upsert("numbers", df, [df.columns[key_index]])
            if step % 5 == 1:
                txn.append("numbers", df)
        expected = [
            row
            for row in expected
            if row[key_index] not in {new[key_index] for new in new_rows}
        ]
        expected += new_rows * ((step % 7 != 5) + (step % 5 == 1))
    assert collect_sorted_rows(warehouse.table("numbers")) == sorted(expected)
    assert collect_sorted_rows(spark.newSession().table("folded.numbers")) == sorted(
        expected
    )
    assert len(warehouse.snapshot().stored("numbers").layers) == 4


def test_sql_in_another_session_reads_latest_committed_version(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "eau potable"), dataset="published")
    reader_session = spark.newSession()
    for start in (0, 5):
        warehouse.replace("numbers", spark.range(start, start + 2))
        assert ids(reader_session.sql("SELECT * FROM published.numbers")) == [
            start,
            start + 1,
        ]
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.replace(
            "numbers", spark.range(9).filter("id < 8 OR raise_error('disk on fire')")
        )

    lineage_df = spark.range(6, 8).withColumn("origin", lit("feed"))
    with warehouse.transaction() as txn:
        txn.declare("numbers", lineage_df.schema, as_lineage=True)
        txn.upsert("numbers", lineage_df, ["id"])
        txn.declare("nothing", lineage_df.schema)
    assert collect_sorted_rows(reader_session.table("published.numbers")) == [
        (5,),
        (6,),
        (7,),
    ]
    assert collect_sorted_rows(reader_session.table("published.numbers_lineage"))[
        :2
    ] == [(5, None), (6, "feed")]
    assert collect_sorted_rows(reader_session.table("published.nothing")) == []


def test_expiration_preserves_data_for_retained_versions_and_open_transactions(
    spark, warehouse
):
    superseded_files = warehouse.replace("numbers", spark.range(1)).inputFiles()
    warehouse.replace("others", spark.range(5, 6))
    with warehouse.transaction() as txn:
        txn.append("late", txn.table("numbers"))
        warehouse.replace("numbers", spark.range(2))
        assert warehouse.expire(keep=1) == ExpirationReport([2, 3], [1], [])
        assert ids(txn.table("numbers")) == [0]
    assert warehouse.expire(keep=2) == ExpirationReport([3, 4], [2], [])
    assert warehouse.expire(keep=2) == ExpirationReport([3, 4], [], [])

    assert not any(Path(urlparse(file).path).exists() for file in superseded_files)
    assert [ids(warehouse.table(name)) for name in ("others", "late")] == [[5], [0]]
    assert ids(warehouse.snapshot(3).table("numbers")) == [0, 1]
    with pytest.raises(UnknownVersionError):
        warehouse.snapshot(2)


def test_expiration_lists_but_does_not_delete_files_from_previous_runs(
    spark, warehouse
):
    warehouse.replace("numbers", spark.range(1))
    reopened_warehouse = Warehouse(spark, str(warehouse.root))
    reopened_warehouse.replace("numbers", spark.range(2))
    report = reopened_warehouse.expire(keep=1)
    assert report.removed == [] and len(report.removable) == 2
    assert all(Path(path).exists() for path in report.removable)


def test_routed_rows_are_appended_to_target_tables_and_can_be_deleted(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "data" / "eau potable é"))
    df = spark.range(0, 6, 1, 2).withColumn("half", col("id") / 2)
    route = when(col("id") % 2 == 0, "even").otherwise("odd")
    with warehouse.transaction() as txn:
        txn.append_routed(
            df, route, {"even": ["id", "half"], "odd": ["id"], "unused": ["id"]}
        )
        txn.delete("odd", spark.range(1, 2))
    assert collect_sorted_rows(warehouse.table("even")) == [
        (0, 0.0),
        (2, 1.0),
        (4, 2.0),
    ]
    assert collect_sorted_rows(warehouse.table("odd")) == [(3,), (5,)]
    assert collect_sorted_rows(warehouse.table("unused")) == []


def test_column_must_be_declared_before_write(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    extra_column_df = spark.range(1, 2).withColumn("note", lit("x"))
    with warehouse.transaction() as txn:
        with pytest.raises(ValueError, match="no column note:string"):
            txn.append("numbers", extra_column_df)
        txn.declare("numbers", extra_column_df.schema)
        txn.append("numbers", extra_column_df)
    assert collect_sorted_rows(warehouse.table("numbers")) == [(0, None), (1, "x")]


def test_path_traversal_in_table_name_is_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="table name"):
        warehouse.replace("../elsewhere", spark.range(1))


def test_materialized_results_remain_in_checkpoint_dir_until_released(spark):
    df = materialize(spark.range(3))
    files = df.inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )
    release(df)
    assert not any(Path(urlparse(file).path).exists() for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
