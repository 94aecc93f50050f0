"""Test the sampler against exact enumeration, and check the model's counts and normalization."""

import random
from collections import Counter
from itertools import product
from math import log10
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit

from clearwell.llm import pitman_yor, queries, seating, shards
from clearwell.llm.pitman_yor import score_documents
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, table

FAST_SAMPLER_OPTIONS = {"burn_in": 0, "samples": 1}


def reference_counts(rows):
    """Yield (doc_id, n_tokens, n_known, train_tokens, base_score) per (doc_id, text, is_train)."""
    tokenized = [[*(text or "").encode().lower().split(), None] for _, text, _ in rows]
    counts = Counter(
        token for row, tokens in zip(rows, tokenized) if row[2] for token in tokens
    )
    total = counts.total()
    for row, tokens in zip(rows, tokenized):
        base_score = sum(
            log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        yield row[0], len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score


def table_count_distribution(dishes, base_probs, discount, strength):
    """Enumerate Chinese restaurant process seatings to get the distribution of tables per dish."""
    seatings = {(): 1.0}
    for dish in dishes:
        next_seatings = Counter()
        for tables, weight in seatings.items():
            next_seatings[*tables, (dish, 1)] += (
                weight * (strength + discount * len(tables)) * base_probs[dish]
            )
            for i, (table_dish, size) in enumerate(tables):
                if table_dish == dish:
                    updated_tables = (*tables[:i], (dish, size + 1), *tables[i + 1 :])
                    next_seatings[updated_tables] += weight * (size - discount)
        seatings = next_seatings
    pmf = Counter()
    for tables, weight in seatings.items():
        table_dish = [dish for dish, _ in tables]
        pmf[tuple(map(table_dish.count, range(len(base_probs))))] += weight / sum(
            seatings.values()
        )
    return pmf


def test_gibbs_sampler_converges_to_chinese_restaurant_distribution():
    customers = np.array([4, 3, 1])
    base_probs = np.array([0.6, 0.1, 0.3])
    n_chains = 40_000
    rng = np.random.default_rng(1)
    tables = np.ones((n_chains, 3), int)
    for _ in range(12):
        rates = (
            seating.draw_table_rates(tables.sum(axis=1), 0.7, 1.5, rng)[:, None]
            * base_probs
        )
        samples = seating.draw_tables(
            np.tile(customers, n_chains), rates.ravel(), 0.7, rng
        )
        tables = samples.reshape(n_chains, 3)
    observed = Counter(map(tuple, tables.tolist()))
    pmf = table_count_distribution(
        np.repeat(range(3), customers).tolist(), base_probs, 0.7, 1.5
    )
    assert set(observed) <= set(pmf)
    assert all(abs(observed[counts] / n_chains - pmf[counts]) < 0.01 for counts in pmf)


@pytest.mark.parametrize(
    ("discount", "rate"), list(product([0.3, 0.85], [0.01, 3, 60, 5000]))
)
def test_large_count_approximation_is_close_to_exact_distribution(discount, rate):
    size = seating.MAX_EXACT_CUSTOMERS + 72
    support = np.arange(size + 1)
    log_weights = seating.log_stirling_numbers(size, discount)[size] + support * np.log(
        rate
    )
    pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = pmf @ support
    samples = seating.draw_tables(
        np.full(20_000, size), np.full(20_000, rate), discount, np.random.default_rng(2)
    )
    assert 1 <= samples.min() and samples.max() <= size
    assert samples.mean() == pytest.approx(mean, rel=0.04)
    assert samples.std() == pytest.approx(
        np.sqrt(pmf @ (support - mean) ** 2), rel=0.15
    )


def test_text_probabilities_sum_to_one(spark):
    """In a bigram model, texts of up to two words determine the probability of all longer texts."""
    rng = random.Random(3)
    words = ["a", "b", "c", "unseen"]
    train_texts = [
        " ".join(rng.choices("aaabbc", k=rng.randrange(6))) for _ in range(400)
    ]
    probes = [(), *product(words), *product(words, words)]
    input_df = documents(spark, [*map(" ".join, probes), *train_texts])
    scores = score_documents(
        input_df, col("doc_id") >= len(probes), burn_in=1, samples=1
    )
    probs = dict(
        zip(
            probes,
            (10**score for _, score in collect_sorted_rows(scores, "doc_id", "score")),
        )
    )
    one_word_probs = np.array([probs[word,] for word in words])
    two_word_probs = np.array(
        [[probs[first, second] for second in words] for first in words]
    )
    nonempty_mass = (
        np.linalg.solve(
            np.eye(4) - two_word_probs / one_word_probs[:, None], np.ones(4)
        )
        @ one_word_probs
    )
    assert probs[()] + nonempty_mass == pytest.approx(1, abs=1e-5)


def test_edge_case_counts_are_exact_across_shards(spark):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *["again and again"] * 30,
        random_text(rng, 1_400_000, "abc"),
        "x" * 100_000,
    ]
    rows = [(i - 5, text, i % 3 > 0) for i, text in enumerate(texts)]
    rows += [(None, "one more", True), (2**62, "one", None), rows[4]]
    input_df = table(spark, "doc_id long, text string, learned boolean", rows)
    input_df = input_df.withColumns(
        {name: lit("in the way") for name in ("score", "shard", "kind")}
    )
    scores = score_documents(
        input_df, col("learned"), shard_bytes=600_000, **FAST_SAMPLER_OPTIONS
    ).collect()
    columns = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
    assert_same_rows(
        ([row[name] for name in columns] for row in scores), reference_counts(rows)
    )
    for row in scores:
        assert row.score < 0 and row.perplexity == pytest.approx(
            10 ** (-row.score / row.n_tokens)
        )


def test_scores_are_independent_of_partitioning_and_shard_routing(spark, monkeypatch):
    rng = random.Random(5)
    input_df = documents(spark, [random_text(rng, 30, "ab") for _ in range(60)])
    direct = score_documents(
        input_df, col("doc_id") > 9, **FAST_SAMPLER_OPTIONS
    ).collect()
    monkeypatch.setattr(shards, "DIRECT_SHARDS", 1)
    relayed = score_documents(
        input_df.repartition(7), col("doc_id") > 9, **FAST_SAMPLER_OPTIONS
    ).collect()
    assert np.array(sorted(relayed)) == pytest.approx(
        np.array(sorted(direct)), rel=1e-5
    )


def test_gibbs_sweeps_skip_singleton_bigrams(spark, monkeypatch):
    shuffle_bytes = Counter()

    def by_shard_spy(df, n_shards, step, *args):
        [(n_bytes,)] = df.select(explode("buffers")).agg(F.sum(length("col"))).collect()
        shuffle_bytes[getattr(step, "func", step)] += n_bytes
        return shards.by_shard(df, n_shards, step, *args)

    monkeypatch.setattr(pitman_yor, "by_shard", by_shard_spy)
    texts = [random_text(random.Random(6), 20_000), *["again and again"] * 9]
    score_documents(documents(spark, texts), lit(True), **FAST_SAMPLER_OPTIONS)
    sweep_bytes = (
        shuffle_bytes[pitman_yor._resample_context_tables]
        + shuffle_bytes[pitman_yor._resample_root_tables]
    )
    assert 0 < sweep_bytes < shuffle_bytes.total() / 10


def test_seeded_scores_are_deterministic_for_null_empty_and_duplicate_rows(spark):
    rows = [
        (None, "to and fro " * 300, -7.369431),
        (1, None, -0.580606),
        (2, "", -0.580606),
        (3, "to and fro once", -3.308240),
        *[(4, "fro and to and", -7.302053)] * 2,
        (5, "lone words only", -1.676502),
        (6, "to and never", -5.030755),
    ]
    input_df = table(spark, "doc_id long, text string", rows)
    scores = score_documents(
        input_df, ~col("doc_id").eqNullSafe(6), burn_in=1, samples=2
    )
    expected = [(doc_id, pytest.approx(score, abs=1e-5)) for doc_id, _, score in rows]
    assert collect_sorted_rows(scores, "doc_id", "score") == expected


def test_empty_training_set_scores_zero_and_empty_input_returns_no_rows(spark):
    scores = score_documents(
        documents(spark, ["a b", None]), lit(False), **FAST_SAMPLER_OPTIONS
    )
    assert (
        collect_sorted_rows(scores, "n_known", "base_score", "score") == [(0, 0, 0)] * 2
    )
    assert score_documents(documents(spark, []), lit(True)).count() == 0


def test_held_out_likelihood_beats_unigram_baseline(spark, corpus):
    docs = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    rows = [
        (row["doc_id"], row["text"], crc32(b"%d" % row["doc_id"]) % 10 > 0)
        for row in docs
    ]
    scores = queries.language_model_scores(spark, corpus).collect()
    assert_same_rows(((row[0], *row[2:6]) for row in scores), reference_counts(rows))
    held_out = [row for row in scores if row.held_out]
    assert {row.doc_id for row in held_out} == {row[0] for row in rows if not row[2]}
    assert sum(row.score for row in held_out) > 0.85 * sum(
        row.base_score for row in held_out
    )
