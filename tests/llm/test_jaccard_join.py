"""Test near-duplicate grouping against a brute-force comparison of all shingle set pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from clearwell.llm import definitions, queries, shards
from clearwell.llm.divide_skip import merge_skip
from clearwell.llm.jaccard_join import (
    count_near_duplicates,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    fetch_sql_rows,
    table,
)


def shingle_sets(texts, width=5):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        sets.append({tuple(words[start : start + width]) for start in starts})
    return sets


def brute_force_groups(texts, threshold="0.8", width=5):
    sets = shingle_sets(texts, width)
    group_ids = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= Fraction(threshold) * (
            len(left) + len(right) - overlap
        ):
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingles), group_ids[doc_id])
        for doc_id, shingles in enumerate(sets)
    ]


def generate_near_duplicate_texts(rng, n_texts):
    """Generate clusters by randomly editing earlier texts. The seed texts share a footer."""
    footer = random_text(rng, 12).split()
    texts = [random_text(rng, rng.randint(3, 70)).split() + footer for _ in range(8)]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = random_text(
                rng, rng.randrange(3)
            ).split()
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_merge_skip_matches_brute_force_counts():
    rng = random.Random(1)
    for _ in range(500):
        postings = [sorted(rng.sample(range(40), rng.randrange(25))) for _ in range(6)]
        weights, min_overlap = rng.choices(range(1, 5), k=6), rng.randint(1, 12)
        candidates = [*sorted(rng.sample(range(40), 30)), 99]
        actual = merge_skip(
            postings,
            weights,
            min_overlap,
            range(3, 37),
            lambda low: min(x for x in candidates if x >= low),
        )
        counts = Counter(
            value for ids, weight in zip(postings, weights) for value in ids * weight
        )
        assert list(actual) == [
            x for x in candidates if 3 <= x < 37 and counts[x] >= min_overlap
        ]


@pytest.mark.parametrize(
    ("threshold", "width", "slice_entries", "direct_shards"),
    [("0.8", 5, 10**6, 10**6), ("0.8", 5, 600, 1), ("0.93", 1, 900, 10**6)],
)
def test_groups_match_brute_force_regardless_of_sharding(
    spark, monkeypatch, threshold, width, slice_entries, direct_shards
):
    monkeypatch.setattr(shards, "DIRECT_SHARDS", direct_shards)
    texts = generate_near_duplicate_texts(random.Random(slice_entries), 400)
    expected = brute_force_groups(texts, threshold, width)
    assert 30 < len({group_id for *_, group_id in expected}) < 300
    input_df = documents(spark, texts)
    groups = find_near_duplicate_groups(
        input_df, float(threshold), width, 10_000, slice_entries
    )
    assert collect_sorted_rows(groups) == expected


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    rng = random.Random(2)
    long_text = random_text(rng, 200_000)
    base_words = random_text(rng, 104).split()
    at_threshold = " ".join(base_words[:84])
    below_threshold = " ".join(base_words[21:])
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " end",
        " ".join(base_words),
        at_threshold,
        below_threshold,
    ]
    texts += [
        "a a a a a",
        "a a a a a a a",
        "a a a a",
        *["the same five words again"] * 40,
    ]
    groups = find_near_duplicate_groups(
        documents(spark, texts, "size", "component", "lists", "shard")
    )
    assert collect_sorted_rows(groups) == brute_force_groups(texts)


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [(-3, "a b", "x"), (-3, "a b", "x"), (2**62, "A B", "y"), (None, "a b", "z")]
    rows += [(5, None, None), (6, None, None)]
    input_df = table(spark, "doc_id long, text string, _word string", rows)
    assert collect_sorted_rows(drop_near_duplicates(input_df)) == [
        rows[3],
        rows[0],
        rows[4],
        rows[5],
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_corpus_groups_match_reference_sql(spark, corpus):
    expected = sorted(fetch_sql_rows(corpus, definitions.NEAR_DUPLICATES_SQL))
    assert collect_sorted_rows(queries.near_duplicates(spark, corpus)) == expected


def test_deduplicates_identical_rows(spark):
    rows = [(1, "one text")] * 300 + [
        (2, "one text"),
        (3, "a second"),
        (3, "a third"),
        (4, "last"),
    ]
    input_df = table(spark, "doc_id long, text string", [*rows, (5, None), (5, None)])
    deduped_df = drop_near_duplicates(
        input_df.selectExpr("*", "map('in', 'the way') AS count")
    )
    assert deduped_df.columns == ["doc_id", "text", "count"]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (1, "one text"),
        *rows[-3:],
        (5, None),
    ]


def test_counts_all_similar_pairs_not_only_spanning_edges(spark):
    rng = random.Random(3)
    base_text = random_text(rng, 100)
    prefix = random_text(rng, 89)
    texts = [
        *generate_near_duplicate_texts(rng, 300),
        *EDGE_CASE_TEXTS,
        *(f"{base_text} {n % 9}" for n in range(20)),
    ]
    # IDs are not unique, and the last two rows overlap heavily but fall below the threshold.
    rows = [(i % 250, text) for i, text in enumerate(texts)]
    rows += [(-1, f"{prefix} {random_text(rng, 15)}") for _ in range(2)]
    sets = shingle_sets(text for _, text in rows)
    match_counts = Counter()
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and 5 * len(left & right) >= 4 * len(left | right):
            match_counts.update([i, j])
    assert match_counts[len(texts) - 1] == 19 and match_counts[len(texts)] == 0
    expected = [(row[0], len(sets[i]), match_counts[i]) for i, row in enumerate(rows)]
    input_df = table(spark, "doc_id long, text string", rows)
    assert collect_sorted_rows(
        count_near_duplicates(input_df, slice_entries=600)
    ) == sorted(expected)
