import random
from collections import Counter
from itertools import combinations

import pytest

from clearwell.operators.similarity import find_one_edit_pairs
from clearwell.plans.quality.queries import similar_actor_names
from clearwell.plans.quality.rules import find_likely_typos
from tests.compare import collect_sorted_rows, run_sql


def is_one_edit(first, second):
    if len(first) == len(second):
        return sum(a != b for a, b in zip(first, second)) == 1
    shorter, longer = sorted((first, second), key=len)
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def test_one_edit_pairs_match_brute_force(spark):
    rng = random.Random(8)
    alphabet = "ab é\N{COMBINING ACUTE ACCENT}\N{MATHEMATICAL BOLD CAPITAL A}"
    texts = {"".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(400)}
    long_text = "".join(rng.choices("ab", k=3000))
    texts |= {long_text, long_text + "a", long_text[:-1] + "c"}
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    pairs_df = find_one_edit_pairs(df, "text")
    expected = [pair for pair in combinations(sorted(texts), 2) if is_one_edit(*pair)]
    assert collect_sorted_rows(pairs_df, "a.text", "b.text") == expected


@pytest.mark.parametrize("dataset", ["realistic", "awkward"])
def test_finds_all_distributor_names_one_edit_apart(spark, folders, dataset):
    names = run_sql(folders[dataset], "SELECT nom_distributeur FROM raw_results")[
        0
    ].to_pylist()
    counts = Counter(name.strip(" ") for name in names if name and name.strip(" "))
    pairs = [pair for pair in combinations(sorted(counts), 2) if is_one_edit(*pair)]
    assert pairs and collect_sorted_rows(
        similar_actor_names(spark, folders[dataset])
    ) == [(a, b, counts[a], counts[b]) for a, b in pairs]


def test_names_are_trimmed_and_counted_before_pairing(spark):
    names = ["EAUX", " EAUX ", "EAU", "AEUX", "X", "", " ", None]
    df = spark.createDataFrame([(name,) for name in names], "owner string")
    assert collect_sorted_rows(find_likely_typos(df, "owner")) == [
        ("EAU", "EAUX", 1, 2)
    ]
