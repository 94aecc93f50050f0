"""Test held-out accuracy and pairwise term interactions, using fictional insults and groups."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clearwell.llm import queries
from clearwell.llm.tables import read_table
from clearwell.llm.toxicity import (
    FactorizationMachine,
    fit_toxicity_model,
    score_toxicity,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, table

LABELS_SCHEMA = "doc_id long, toxic int"


def test_forward_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(0.3, rng.normal(size=20), rng.normal(size=(3, 20)))
    bags = [[], [4], [1, 7, 8, 19], [], [2, 3], []]
    probabilities, _ = model.forward(
        np.array(sum(bags, [])), np.array(list(map(len, bags)))
    )
    for bag, probability in zip(bags, probabilities):
        interactions = sum(
            model.factors[:, a] @ model.factors[:, b] for a, b in combinations(bag, 2)
        )
        margin = 0.3 + model.weights[bag].sum() + interactions / max(len(bag), 1)
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_group_specific_insults_require_pairwise_interactions(spark):
    rng, texts, is_toxic = random.Random(2), [], []
    for _ in range(1500):
        word, group = rng.randrange(2), rng.randrange(2)
        filler = random_text(rng, 6, "ae")
        texts.append(
            f"{['glorp', 'snarf'][word]} {filler} {['Zorbians', 'Quillets'][group]}"
        )
        is_toxic.append(word == group)
    labels = table(spark, LABELS_SCHEMA, enumerate(map(int, is_toxic[:1200])))

    def evaluate_accuracy(**options):
        model = fit_toxicity_model(documents(spark, texts), labels, **options)
        return np.mean(
            (model.score(pa.array(texts[1200:])).to_numpy() > 0.5) == is_toxic[1200:]
        )

    assert evaluate_accuracy() > 0.97 and evaluate_accuracy(rank=0) < 0.7


def test_fits_and_scores_edge_case_rows(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 20) + " glorp!" * (n % 5 == 0) for n in range(300)),
    ]
    labels = [
        (doc_id, int("glorp" in (text or ""))) for doc_id, text in enumerate(texts)
    ]
    labels += [(None, 1), (0, None), (10**9, 1), labels[20]]
    input_df = documents(
        spark, [*texts, "calm " * 1_400_000 + "GLORP"], "toxic", "terms", "toxicity"
    )
    model = fit_toxicity_model(
        input_df, table(spark, LABELS_SCHEMA, labels), max_examples=250
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(input_df, model), "doc_id", "toxicity"
        )
    ]
    assert (
        scores[0]
        == scores[1]
        == scores[2]
        == pytest.approx(1 / (1 + np.exp(-model.bias)))
    )
    assert [int(score >= 0.3) for score in scores] == [
        label for _, label in labels[:-4]
    ] + [1]


def test_empty_training_set_scores_zero(spark):
    input_df = documents(spark, ["glorp", None])
    model = fit_toxicity_model(input_df, table(spark, LABELS_SCHEMA, []))
    assert collect_sorted_rows(score_toxicity(input_df, model), "toxicity") == [
        (0,),
        (0,),
    ]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_recall_is_high_and_false_positive_rate_is_low(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, corpus_dir).filter("held_out")
    joined_df = scores.join(read_table(spark, corpus_dir, "labels"), "doc_id")
    positive_rates = dict(joined_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
