"""Queries that run the corpus operators with production settings on the tables in a directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, lit, struct

from clearwell.llm import decontamination, jaccard_join, packing, pitman_yor, url_rules
from clearwell.llm.language_id import fit_language_filter, identify_languages
from clearwell.llm.tables import read_table
from clearwell.llm.token_counts import UnigramCounter, count_tokens
from clearwell.llm.toxicity import fit_toxicity_model, score_toxicity
from clearwell.sources.tables import ensure_parallelism

TOXICITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"

# Crawl policy rules, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the corpus."""
    scores = pitman_yor.score_documents(
        _read_documents(spark, data_dir), ~_in_fold(0, of=10)
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scores.select("doc_id", (~col("learned")).alias("held_out"), *metric_cols)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its position."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(_read_documents(spark, data_dir), benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the corpus."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(
        documents, fit_language_filter(documents.filter(~held_out))
    )
    predicted_lang = col("language.lang").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), predicted_lang, "language.score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's crawl policy verdict and matching rule. Unmatched pages are allowed."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_array).toDF("verdict", "host", "path")
    verdicts = url_rules.apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with its checksum."""
    return build_packing_manifest(_read_documents(spark, data_dir), tokenizer_dir)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its near-duplicate group."""
    return jaccard_join.find_near_duplicate_groups(_read_documents(spark, data_dir))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    counter = UnigramCounter.from_sentencepiece(
        _resolve_tokenizer_path(tokenizer_dir, COUNTING_TOKENIZER)
    )
    return count_tokens(_read_documents(spark, data_dir), counter).select(
        "doc_id", "n_tokens"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 75% of the labels."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(documents, model, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's ids with the checksum ``ids_crc32``."""
    pieces = (
        _tokenize_documents(documents, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def build_training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents into sequences of token ids for training."""
    packed = packing.pack_pieces(
        _tokenize_documents(documents, tokenizer_dir), SEQUENCE_TOKENS
    )
    return packing.assemble_sequences(packed)


def _tokenize_documents(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, PACKING_TOKENIZER)
    return packing.tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in ``fold`` out of ``of`` folds, based only on its id's hash."""
    return crc32(col("doc_id").cast("string")) % of == fold


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
