"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from clearwell.storage.paths import SharedPath

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_folder(spark: SparkSession) -> str:
    """A new location under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return f"{_get_application_folder(spark.sparkContext, _get_scratch_root(spark))}/{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage.

    Uses Parquet rather than an RDD checkpoint so that later steps benefit from column pruning and
    Spark can decide whether to broadcast the result based on its actual size.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark)
    df.write.parquet(folder)
    materialized = spark.read.schema(df.schema).parquet(folder)
    _MATERIALIZED_PATHS[materialized] = folder
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``. They must not be read afterwards."""
    for df in dfs:
        SharedPath(df.sparkSession.sparkContext, _MATERIALIZED_PATHS.pop(df)).remove()


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block, rather than on garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


@cache
def _get_application_folder(context: SparkContext, root: str) -> str:
    folder = SharedPath(context, root) / f"clearwell-{uuid4().hex}"
    folder.create_until_exit()
    return str(folder)
