"""Helpers for building small test corpora. All words, chats and addresses are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import run_sql

# Edge cases for text operators: null, empty, blank, unusual whitespace or casing, and no letters.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    " Two  WORDS\n",
    "Éa éa İ ß\u00a0nbsp\u2003em\x1cfs\x85nel",
    "a\x00b \U0001f9ea 日本語のテキスト",
    "12 34 !!! ---",
)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def documents(
    spark: SparkSession, texts: Iterable[str | None], *extra_columns: str
) -> DataFrame:
    """Create documents with IDs from 0, adding ``extra_columns`` to test for name collisions."""
    docs = table(spark, "doc_id long, text string", enumerate(texts))
    return docs.withColumns({name: lit("in the way") for name in extra_columns})


def random_text(rng: random.Random, n_words: int, letters: str = "aeiklmnost") -> str:
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def fetch_sql_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
