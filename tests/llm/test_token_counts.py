"""Test token counts against the output of a reference unigram tokenizer."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from clearwell.llm import queries
from clearwell.llm.token_counts import SPACE_SIGN, UnigramCounter, count_tokens
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text


def unigram_model(scores, byte_fallback):
    min_score = min(scores.values())
    byte_pieces = [(f"<0x{byte:02X}>", min_score) for byte in range(256)]
    return Unigram(
        [("<unk>", min_score), *byte_pieces, *scores.items()], 0, byte_fallback
    )


@pytest.fixture(scope="module")
def published(tokenizers):
    """Return a real vocabulary's counter, SentencePiece processor and reference count function."""
    tokenizer_file = tokenizers / queries.COUNTING_TOKENIZER
    counter = UnigramCounter.from_sentencepiece(tokenizer_file)
    processor = SentencePieceProcessor(str(tokenizer_file))
    model = unigram_model(counter.scores, byte_fallback=True)
    return (
        counter,
        processor,
        lambda text: len(model.tokenize(processor.normalize(text or ""))),
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("within_words", [False, True])
def test_matches_tokenizer_on_ties_and_unknown_characters(byte_fallback, within_words):
    rng = random.Random(1)
    for _ in range(40):
        letters = "abé" if within_words else "abé" + SPACE_SIGN
        pieces = ("".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(25))
        scores = {SPACE_SIGN * rng.choice([0, 0, 1, 2]) + piece: 0 for piece in pieces}
        scores = {piece: -float(len(piece) + rng.choice([0, 0, 1])) for piece in scores}
        texts = [
            "".join(rng.choices("aabbé語" + SPACE_SIGN, k=length))
            for length in range(40)
        ]
        model = unigram_model(scores, byte_fallback)
        counts = UnigramCounter(scores, byte_fallback).count(pa.array(texts))
        assert counts.to_pylist() == [len(model.tokenize(text)) for text in texts]


def test_tie_break_prefers_longer_last_piece():
    scores = {"a": -1.0, "b": -1.0, "d": -1.0, "cd": -2.0, "abc": -3.0, "c": -9.0}
    assert UnigramCounter(scores).count(pa.array(["abcd"])).to_pylist() == [3]


def test_counts_edge_case_texts_without_truncation(spark, published):
    counter, _, reference_count = published
    texts = [
        *EDGE_CASE_TEXTS,
        "</s> <s>",
        "x" * 50_000,
        random_text(random.Random(2), 100_000),
        "one",
    ]
    counts_df = count_tokens(documents(spark, texts, "n_tokens"), counter)
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(map(reference_count, texts))
    )
    assert count_tokens(documents(spark, []), counter).collect() == []


def test_corpus_counts_match_unigram_and_approximate_bpe(spark, corpus, published):
    _, processor, reference_count = published
    docs = pq.read_table(f"{corpus}/documents.parquet").to_pydict()
    counts = collect_sorted_rows(queries.token_counts(spark, corpus))
    assert counts == sorted(zip(docs["doc_id"], map(reference_count, docs["text"])))
    bpe_total = sum(map(len, processor.encode(docs["text"])))
    assert sum(count for _, count in counts) == pytest.approx(bpe_total, rel=0.05)
