"""Test held-out accuracy and Bloom filter false positive rates, using synthetic languages."""

import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from clearwell.llm import queries
from clearwell.llm.language_id import fit_language_filter, identify_languages
from clearwell.llm.tables import read_table
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, random_text, table

EXAMPLES_SCHEMA = "lang string, text string"
# Enough languages to need a multi-byte mask. Adjacent languages share half of their letters.
ALPHABETS = {f"l{i:02}": ascii_lowercase[2 * i :][:4] for i in range(11)}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (lang, random_text(rng, 2000, letters)) for lang, letters in ALPHABETS.items()
    ]
    rows += [rows[3], rows[3], (None, "ωψω ψωψ"), ("mute", None), ("mute", "12 34")]
    return fit_language_filter(table(spark, EXAMPLES_SCHEMA, rows), n_slots=2048)


def test_distinguishes_similar_languages_in_short_texts(model):
    rng = random.Random(2)
    texts = pa.array([random_text(rng, 6, letters) for letters in ALPHABETS.values()])
    assert [pred["lang"] for pred in model.identify(texts).to_pylist()] == list(
        ALPHABETS
    )


def test_false_positives_match_reported_rates_and_do_not_inflate_scores(model):
    masks = model.holders(np.arange(-200_000, 0))
    measured = np.unpackbits(
        masks, axis=1, count=len(ALPHABETS), bitorder="little"
    ).mean(axis=0)
    assert measured.min() > 0.05
    assert measured == pytest.approx(model.false_positive_rates, abs=0.01)
    unknown_lang_text = random_text(random.Random(3), 5000, "αβγδεζηθικλμνξπρστυφ")
    assert model.identify(pa.array([unknown_lang_text]))[0]["score"].as_py() < 0.03


def test_handles_edge_case_texts(spark, model):
    long_text = (
        random_text(random.Random(4), 50, "abcd")
        + " "
        + random_text(random.Random(5), 1_300_000, "uvwx")
    )
    texts = [None, "", " \n", "12 34 ™ !", "1a1", long_text, "ABCD DCAB", "ABCD DCAB"]
    result_df = identify_languages(
        documents(spark, texts, "language", "lang", "score"), model
    )
    assert result_df.columns == ["doc_id", "text", "language", "lang", "score"]
    predictions = [
        tuple(pred) for _, pred in collect_sorted_rows(result_df, "doc_id", "language")
    ]
    assert predictions[:5] == [("und", 0)] * 4 + [("l03", 0)]
    assert [lang for lang, _ in predictions[5:]] == ["l10", "l00", "l00"]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_filter(table(spark, EXAMPLES_SCHEMA, []))
    result_df = identify_languages(documents(spark, ["abcd", None]), empty_model)
    assert collect_sorted_rows(result_df, "language.*") == [("und", 0)] * 2
    assert identify_languages(documents(spark, []), model).collect() == []


def test_identifies_language_of_held_out_documents(spark, corpus):
    labels = read_table(spark, corpus, "documents").select("doc_id", "lang")
    rows = queries.document_languages(spark, corpus).join(labels, "doc_id").collect()
    assert len(rows) == labels.count() and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.99
