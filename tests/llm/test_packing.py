"""Test packing plans against lower bounds and packed sequences against tokenizer output."""

import random
from collections import Counter, defaultdict
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from clearwell.llm import packing_plan, queries, token_ids
from clearwell.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, table


def random_texts(count):
    rng = random.Random(2)
    fragments = [*"aas'éЯª日1.,!—   \n\n\t\x1c\x85\u00a0\u00ad\u3000", "<|endoftext|>"]
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]


def pieces_of(tokenizer_file, texts, capacity):
    """Return each piece's start offset and serialized token IDs, keyed by (doc_id, piece)."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    pieces = {}
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            pieces[doc_id, piece] = (start, np.array(ids[start:end], "<u4").tobytes())
    return pieces


def count_contiguous_sequences(rows, capacity):
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return len(lengths)


@pytest.mark.parametrize(
    ("demand", "capacity", "fewest"),
    [
        ({51: 600, 27: 600, 26: 600, 23: 1200}, 100, 900),
        ({60: 1000, 41: 7}, 100, 1004),
        ({1: 10**12, 1024: 3 * 10**11, 700: 5}, 1024, 300_976_562_504),
        ({1: 3}, 1, 3),
        (dict.fromkeys(range(1, 1025), 40), 1024, 20_500),
        (dict.fromkeys(range(200, 483), 300), 1024, 28_273),
    ],
)
def test_plan_packs_all_pieces_near_optimally(demand, capacity, fewest):
    """Best-fit packing alone needs 1100 sequences for the first case."""
    histogram = np.array([demand.get(length, 0) for length in range(capacity + 1)])
    plan = packing_plan.plan_sequences(histogram, capacity)
    packed_counts = Counter()
    for configuration, n_sequences in plan.items():
        assert sum(configuration) <= capacity
        for length in configuration:
            packed_counts[length] += n_sequences
    assert packed_counts == demand
    assert fewest <= plan.total() <= fewest * 1.002
    relaxed = packing_plan.solve_relaxation(histogram, capacity)
    assert sum(relaxed.values()) == pytest.approx(fewest, rel=0.005)


def test_word_encoder_matches_text_encoder(tokenizers, monkeypatch):
    monkeypatch.setattr(token_ids, "_REMEMBERED_BYTES", 200_000)
    tokenizer_json = (tokenizers / queries.PACKING_TOKENIZER).read_text(
        encoding="utf-8"
    )
    assert token_ids.supports_word_encoding(tokenizer_json)
    word_encoder = token_ids.WordEncoder(tokenizer_json)
    text_encoder = token_ids.TextEncoder(tokenizer_json)
    texts = pa.array([*EDGE_CASE_TEXTS, *random_texts(20_000)])
    for batch in (
        texts[:1],
        *(texts[start : start + 2000] for start in range(0, len(texts), 2000)),
    ):
        assert (
            word_encoder.encode(batch).to_pylist()
            == text_encoder.encode(batch).to_pylist()
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_sequences_preserve_token_ids_of_edge_case_texts(spark, tokenizers, name):
    rng = random.Random(1)
    texts = random_texts(300)
    texts += [
        *EDGE_CASE_TEXTS,
        "a" + " a" * 30,
        "a" + " a" * 31,
        random_text(rng, 30_000),
        texts[0],
    ]
    pieces = tokenize_into_pieces(
        documents(spark, texts, "length", "ids"), tokenizers / name, 32, 2
    )
    unpacked = {}
    for sequence in assemble_sequences(pack_pieces(pieces, 32)).collect():
        assert (
            len(sequence.ids)
            == 4 * sum(piece.length for piece in sequence.pieces)
            <= 4 * 32
        )
        for offset, length, *key in sequence.pieces:
            unpacked[*key] = bytes(sequence.ids[4 * offset : 4 * (offset + length)])
    expected = pieces_of(tokenizers / name, enumerate(texts), 32)
    assert unpacked == {key: ids for key, (_, ids) in expected.items()}


def test_packs_duplicate_rows_with_conflicting_column_names(spark):
    rows = [(7, None, "x", "y", "z")] * 50 + [(3, "a", None, "y", "z")] * 50
    pieces = table(
        spark, "length int, row string, rank string, low string, offset string", rows
    )
    packed_df = pack_pieces(pieces, 10)
    assert packed_df.columns == [
        "length",
        "row",
        "rank",
        "low",
        "sequence_id",
        "offset",
    ]
    assert count_contiguous_sequences(packed_df.collect(), 10) == 50
    assert collect_sorted_rows(
        packed_df, "length", "row", "rank", "low"
    ) == collect_sorted_rows(pieces.drop("offset"))


def test_empty_input_returns_no_pieces_and_invalid_lengths_raise(spark):
    assert queries.build_packing_manifest(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, "length long", [(None,), (0,), (11,), (10,)]), 10)


def test_packs_corpus_with_minimal_padding(spark, corpus, tokenizers):
    docs = pq.read_table(f"{corpus}/documents.parquet").to_pydict()
    tokenizer_file = tokenizers / queries.PACKING_TOKENIZER
    expected = pieces_of(tokenizer_file, zip(docs["doc_id"], docs["text"]), 1024)
    rows = queries.packed_pieces(spark, corpus).collect()
    assert sorted(row[:5] for row in rows) == sorted(
        (*key, start, len(ids) // 4, crc32(ids))
        for key, (start, ids) in expected.items()
    )
    assert count_contiguous_sequences(rows, 1024) <= 1.005 * ceil(
        sum(row.length for row in rows) / 1024
    )
