"""Test approximate matching against a full edit distance matrix, using synthetic benchmarks."""

import random

import pytest

from clearwell.llm import queries
from clearwell.llm.decontamination import find_best_match_end, drop_leaks, find_leaks
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    fetch_sql_rows,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = "Which river runs past the old mill of Varn in spring?"


def edit_distance_last_row(pattern, text, free_start=True):
    row = [0 if free_start else j for j in range(len(text) + 1)]
    for i, pattern_token in enumerate(pattern, 1):
        prev, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev[j] + (pattern_token != text_token),
                    prev[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def test_bit_parallel_distance_matches_edit_matrix():
    rng = random.Random(1)
    for _ in range(300):
        pattern, text = (
            rng.choices(range(3), k=rng.randint(min_len, 90)) for min_len in (1, 0)
        )
        row = edit_distance_last_row(pattern, text)
        assert find_best_match_end(pattern, text) == (min(row), row.index(min(row)))


@pytest.mark.parametrize(
    ("error_rate", "block_bytes"), [(0, 10**6), (0.2, 10**6), (0.35, 200)]
)
def test_finds_exactly_the_items_within_error_rate(spark, error_rate, block_bytes):
    rng = random.Random(2)
    items = [rng.choices("abcd", k=rng.randint(1, 22)) for _ in range(16)]
    texts = [rng.choices("abcd", k=rng.randrange(50)) for _ in range(120)]
    for text in texts[::2]:
        leaked_words = [word for word in rng.choice(items) if rng.random() > 0.1]
        pos = rng.randint(0, len(text))
        text[pos:pos] = [word if rng.random() > 0.1 else "e" for word in leaked_words]
    expected = [
        (doc_id, item_id, min(row), row.index(min(row)))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if min(row := edit_distance_last_row(item, text))
        <= round(error_rate * len(item), 6)
    ]
    benchmark = table(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    leaks = find_leaks(
        documents(spark, map(" ".join, texts)), benchmark, error_rate, block_bytes
    )
    actual = collect_sorted_rows(
        leaks, "doc_id", "item_id", "distance", "end_word", "start_word"
    )
    assert [leak[:4] for leak in actual] == expected
    for doc_id, item_id, distance, end, start in actual:
        assert (
            edit_distance_last_row(
                items[item_id], texts[doc_id][start:end], free_start=False
            )[-1]
            == distance
        )


def test_ignores_edge_case_rows_and_finds_edited_item_at_end_of_long_text(spark):
    edited_question = "WHICH  river\nruns — past the new mill, of Varn; in spring"
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_text(random.Random(3), 1_300_000)} {edited_question}",
        QUESTION,
        QUESTION,
    ]
    input_df = documents(spark, texts, "item_id", "distance")
    items = [
        (7, QUESTION),
        (7, QUESTION),
        (8, None),
        (9, "?!"),
        (None, "never seen anywhere"),
    ]
    benchmark = table(spark, ITEMS_SCHEMA, items)
    first_leak_id = len(EDGE_CASE_TEXTS)
    assert collect_sorted_rows(find_leaks(input_df, benchmark)) == [
        (first_leak_id, 7, 11, 1, 1_300_000, 1_300_011),
        (first_leak_id + 1, 7, 11, 0, 0, 11),
        (first_leak_id + 2, 7, 11, 0, 0, 11),
    ]
    clean_df = drop_leaks(input_df, benchmark, block_bytes=100)
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        input_df.filter(f"doc_id < {first_leak_id}")
    )


def test_finds_all_items_that_share_a_phrase(spark):
    items = [f"{'la ' * 6} first{i} second{i} third{i}" for i in range(40)]
    input_df = documents(spark, ["la " * 12_000, *items])
    leaks = find_leaks(input_df, table(spark, ITEMS_SCHEMA, enumerate(items)))
    assert collect_sorted_rows(leaks, "doc_id", "item_id") == [
        (i + 1, i) for i in range(40)
    ]


def test_empty_tables_have_no_leaks(spark):
    assert (
        find_leaks(
            documents(spark, EDGE_CASE_TEXTS), table(spark, ITEMS_SCHEMA, [])
        ).count()
        == 0
    )
    assert (
        find_leaks(
            documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, QUESTION)])
        ).count()
        == 0
    )


def test_benchmark_leaks_finds_verbatim_items_in_one_pass(spark, corpus):
    verbatim_sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    leaks = queries.benchmark_leaks(spark, corpus)
    assert get_physical_plan(leaks).count(") ArrowEvalPython") == 1
    assert (
        collect_sorted_rows(leaks, "doc_id", "item_id")
        == sorted(fetch_sql_rows(corpus, verbatim_sql))
        != []
    )
