"""Pipeline that filters raw documents and packs them into training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. The
first four stages filter documents without modifying them, preserving any extra columns; the
near-duplicate stage also deduplicates identical rows. The last stage returns the token chunks and
their positions in the sequences. Every stage returns an empty result for empty input.

When submitted as a job, it writes the training sequences with their token IDs:

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clearwell.llm import decontamination, jaccard_join, language_id, queries, toxicity
from clearwell.llm.tables import read_table
from clearwell.session import build_session
from clearwell.sources.tables import ensure_parallelism
from clearwell.storage.scratch import materialize, release

# Minimum fraction of n-grams typical of the best-matching language; below it, language is unknown.
MIN_LANGUAGE_SCORE = 0.2

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on labelled documents and drop toxic ones. Keep all if none is labelled."""
    docs = ensure_parallelism(docs, "doc_id")
    score_col = _unique_column_name()
    model = toxicity.fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    scored_df = toxicity.score_toxicity(docs, model, score_col)
    return scored_df.filter(col(score_col) < queries.TOXICITY_THRESHOLD).drop(score_col)


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``."""
    docs = ensure_parallelism(docs, "doc_id")
    prediction_col = _unique_column_name()
    scored_df = language_id.identify_languages(
        docs, language_id.fit_language_filter(docs), prediction_col
    )
    return scored_df.filter(col(prediction_col)["score"] >= MIN_LANGUAGE_SCORE).drop(
        prediction_col
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per cluster of exact or near duplicates, plus rows with no ID."""
    return jaccard_join.drop_near_duplicates(ensure_parallelism(docs, "doc_id"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_leaks(ensure_parallelism(docs, "doc_id"), benchmark_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packing manifest: each document chunk's position and token ID checksum."""
    return queries.build_packing_manifest(ensure_parallelism(docs, "doc_id"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    return _apply_stages(STAGES, spark, sf_dir)


def build_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter ``documents`` as ``run`` does, and return the sequences with their token IDs."""
    return queries.build_training_sequences(
        ensure_parallelism(_apply_stages(STAGES[:-1], spark, sf_dir), "doc_id")
    )


def main() -> None:
    parser = ArgumentParser(
        description="Filter a corpus and pack it into training sequences."
    )
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument(
        "output", help="new folder for the training sequences, as Parquet"
    )
    args = parser.parse_args()
    build_sequences(build_session(), args.tables).write.parquet(args.output)


def _apply_stages(
    stages: Sequence[Stage], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(stages):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs


def _unique_column_name() -> str:
    return f"verdict_{uuid4().hex}"


if __name__ == "__main__":
    main()
