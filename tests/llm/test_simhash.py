"""Test SimHash against a bit-by-bit reference and neighbour search against brute force."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from clearwell.llm import simhash
from clearwell.llm.simhash import (
    find_pairs_within_radius,
    count_neighbours,
    fingerprint_texts,
    fingerprint_similarity,
)
from clearwell.storage.scratch import materialize
from tests.compare import (
    get_join_row_counts,
    get_physical_plan,
    collect_sorted_rows,
    get_shuffle_row_counts,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, table

# Spark's initial seed for multi-column hashes.
SPARK_SEED = 42


def signed(bits):
    return bits - (bits >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    words = (text or "").lower().encode().split()
    votes = [0] * 64
    for start in range(max(len(words) - 4, 1)):
        shingle = words[start : start + 5]
        shingle_hash = SPARK_SEED
        for word in shingle:
            shingle_hash = xxhash.xxh64_intdigest(word, shingle_hash)
        weight = min(-(-sum(map(len, shingle)) // 8), 8)
        for bit in range(64):
            votes[bit] += weight if shingle_hash >> bit & 1 else -weight
    return signed(sum(1 << bit for bit in range(64) if votes[bit] > 0))


def clustered_fingerprints():
    rng = random.Random(2)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), i % 5)) for i in range(400)
    ]
    return [signed(rng.choice(centres[:1] * 6 + centres) ^ mask) for mask in flip_masks]


def test_fingerprints_match_reference_simhash(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e f",
        "x" * 500,
        "to and fro " * 99,
        random_text(rng, 20_000),
    ]
    input_df = documents(spark, texts, "words", "hash", "start", "fingerprint")
    fingerprints = fingerprint_texts(input_df.union(input_df.where("doc_id > 5")))
    assert collect_sorted_rows(fingerprints) == [
        (doc_id, reference_simhash(text)) for doc_id, text in enumerate(texts)
    ]
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(fingerprints))


def test_similarity_is_high_for_small_edit_and_near_half_for_unrelated_text(spark):
    rng = random.Random(3)
    text = random_text(rng, 3000)
    unrelated_text = random_text(rng, 3000)
    rows = [
        (
            reference_simhash(text),
            reference_simhash(text + " more"),
            reference_simhash(unrelated_text),
        )
    ]
    input_df = table(spark, "own long, edited long, other long", rows)
    edited_sim, unrelated_sim = input_df.select(
        fingerprint_similarity("own", "edited"), fingerprint_similarity("own", "other")
    ).first()
    assert edited_sim >= 61 / 64 and 0.3 < unrelated_sim < 0.7


@pytest.mark.parametrize(
    ("radius", "blocks", "slice_rows"), [(3, 3, 999), (5, 2, 9), (0, 1, 9)]
)
def test_finds_each_pair_within_radius_once(spark, radius, blocks, slice_rows):
    values = clustered_fingerprints()
    fingerprints = table(spark, "fingerprint long", zip([*values, None]))
    pairs = [(*pair, distance(*pair)) for pair in combinations(sorted(set(values)), 2)]
    result_df = find_pairs_within_radius(fingerprints, radius, blocks, slice_rows)
    assert collect_sorted_rows(result_df) == [
        pair for pair in pairs if pair[2] <= radius
    ]
    assert not re.search("NestedLoop|Cartesian", get_physical_plan(result_df))


@pytest.mark.parametrize(("radius", "options"), [(3, {"radius": 3}), (12, {})])
def test_duplicates_count_as_neighbours(spark, radius, options):
    values = clustered_fingerprints()
    rows = [(value, "in the way") for value in [None, *values]]
    input_df = table(spark, "fingerprint long, n_neighbours string", rows)
    expected = [
        (value, sum(distance(value, other) <= radius for other in values) - 1)
        for value in values
    ]
    assert collect_sorted_rows(count_neighbours(input_df, **options)) == [
        (None, None),
        *sorted(expected),
    ]


def count_near_duplicates(n_fingerprints):
    rng = random.Random(6)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), i % 9))
        for i in range(n_fingerprints)
    ]
    values = [signed(0x0123456789ABCDEF ^ mask) for mask in flip_masks]
    return sorted(
        (value, sum(distance(value, other) <= 12 for other in values) - 1)
        for value in values
    )


@pytest.fixture
def stored_steps(monkeypatch):
    """Capture the DataFrames the search materializes, executing each to populate plan metrics."""
    captured_dfs = []

    def materialize_spy(df):
        df.collect()
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(simhash, "materialize", materialize_spy)
    return captured_dfs


def test_counts_near_duplicates_without_pairwise_join_explosion(spark, stored_steps):
    expected = count_near_duplicates(800)
    counts_df = count_neighbours(
        table(spark, "fingerprint long", [row[:1] for row in expected])
    )
    assert collect_sorted_rows(counts_df) == expected
    assert (
        max(n for df in [*stored_steps, counts_df] for n in get_join_row_counts(df))
        <= 91 * 800
    )


def test_fingerprints_without_neighbours_skip_bucket_aggregation(spark):
    rng = random.Random(7)
    expected = [(0, 1), (1, 1), *((signed(rng.getrandbits(64)), 0) for _ in range(300))]
    counts_df = count_neighbours(
        table(spark, "fingerprint long", [row[:1] for row in expected])
    )
    assert collect_sorted_rows(counts_df) == sorted(expected)
    assert "collect_list" in get_physical_plan(counts_df) and max(
        get_shuffle_row_counts(counts_df)
    ) < 2 * len(expected)


@pytest.mark.parametrize("radius", [0, 12])
def test_handles_nulls_and_duplicates_when_no_distinct_pair_is_within_radius(
    spark, radius
):
    input_df = table(spark, "fingerprint long", zip([None, None, -1, 0, 0, 0]))
    assert collect_sorted_rows(count_neighbours(input_df, radius)) == [
        *[(None, None)] * 2,
        (-1, 0),
        *[(0, 2)] * 3,
    ]


def test_sums_neighbour_counts_across_bucket_slices(spark):
    expected = count_near_duplicates(200)
    input_df = table(spark, "fingerprint long", [row[:1] for row in expected])
    assert collect_sorted_rows(count_neighbours(input_df, slice_rows=20)) == expected


def test_search_is_exact_at_default_radius_boundary(spark):
    rng = random.Random(4)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), i % 15)) for i in range(300)
    ]
    values = sorted({signed(rng.choice([0, 2**64 - 1]) ^ mask) for mask in flip_masks})
    pairs = [(*pair, distance(*pair)) for pair in combinations(values, 2)]
    assert {12, 13} < {pair[2] for pair in pairs}
    result_df = find_pairs_within_radius(
        table(spark, "fingerprint long", zip(values)), slice_rows=20
    )
    assert collect_sorted_rows(result_df) == [pair for pair in pairs if pair[2] <= 12]


@pytest.mark.parametrize(("similarity", "recall"), [(0.8, 0.75), (0.9, 0.97)])
def test_near_duplicates_are_neighbours_and_unrelated_texts_are_not(
    spark, similarity, recall
):
    rng = random.Random(5)
    texts = [random_text(rng, 204) for _ in range(400)]
    # Each text has 200 shingles; the fraction a truncated copy retains is the Jaccard similarity.
    near_duplicates = [
        " ".join(text.split()[: round(200 * similarity) + 4]) for text in texts[:300]
    ]
    counts_df = count_neighbours(
        fingerprint_texts(documents(spark, texts + near_duplicates))
    )
    counts = [
        count for _, count in collect_sorted_rows(counts_df, "doc_id", "n_neighbours")
    ]
    assert counts[:300].count(1) >= 300 * recall
    assert counts[400:] == counts[:300] and not any(counts[300:400])


def test_empty_input_returns_no_rows(spark):
    assert count_neighbours(fingerprint_texts(documents(spark, []))).collect() == []
