"""Test that each pipeline stage drops exactly the expected rows from a synthetic corpus."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit
from tokenizers import Tokenizer

import corpus_pipeline
from clearwell.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, SEQUENCE_TOKENS
from clearwell.llm.tables import SCHEMAS, read_table
from clearwell.storage.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpora import random_text, table

N_CLEAN = 200
EXPECTED_DROPS_BY_STAGE = {
    "toxicity": set(range(1000, 1040)),
    "language_id": {2000, 2001, 2002, 2003},
    "near_duplicates": {3000, 3001},
    "decontamination": {4000},
}


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = [random_text(rng, 80) for _ in range(N_CLEAN - 1)]
    item = random_text(rng, 30)
    texts = dict(enumerate([*clean_texts, random_text(rng, 30_000)]))
    texts |= {
        doc_id: f"{random_text(rng, 80)} glorp, glorp"
        for doc_id in EXPECTED_DROPS_BY_STAGE["toxicity"]
    }
    texts |= {
        2000: None,
        2001: "",
        2002: "12 34",
        3000: clean_texts[0],
        3001: clean_texts[1] + " kola",
    }
    texts[4000] = f"{random_text(rng, 50)} {item.upper()[10:]}"
    documents = [(doc_id, text, "xx", None, None) for doc_id, text in texts.items()]
    tables = {
        "documents": [
            *documents,
            (2003, random_text(rng, 80, "αβγδε"), None, "elsewhere", 0),
        ],
        "labels": [
            (doc_id, None, int(doc_id > 999))
            for doc_id in (*range(150), *range(1000, 1030))
        ],
        "benchmark": [(1, item), (2, None)],
    }
    for name, rows in tables.items():
        table(spark, SCHEMAS[name], rows).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


def ids(df):
    return {doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")}


def test_each_stage_drops_only_expected_rows_and_preserves_columns(spark, planted):
    conflicting_cols = (
        "toxicity",
        "language",
        "score",
        "toxic",
        "component_id",
        "_bits",
        "length",
    )
    docs = read_table(spark, planted, "documents").withColumns(
        dict.fromkeys(conflicting_cols, lit("x"))
    )
    null_id_df = docs.filter("doc_id = 8").withColumn("doc_id", lit(None).cast("long"))
    # The copy with a null doc_id also ends in an invalid UTF-8 byte.
    null_id_df = null_id_df.withColumn(
        "text", concat("text", lit(b"\xff").cast("string"))
    )
    docs = input_df = materialize(
        docs.union(docs.filter("doc_id = 7")).union(null_id_df)
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, planted))
        assert (
            result_df.columns == docs.columns
            and ids(docs) - ids(result_df) == EXPECTED_DROPS_BY_STAGE[name]
        )
        docs = result_df
    clean_df = input_df.filter(f"doc_id IS NULL OR doc_id < {N_CLEAN}")
    assert collect_sorted_rows(docs) == collect_sorted_rows(clean_df.distinct())
    assert ids(corpus_pipeline.pack_sequences(spark, docs, planted)) == ids(docs)


def test_end_to_end_run_packs_clean_documents(spark, planted):
    assert ids(corpus_pipeline.run(spark, planted)) == set(range(N_CLEAN))


def test_sequences_contain_all_tokens_of_clean_documents(spark, planted, tokenizers):
    pieces, tokens_by_doc = {}, {}
    for sequence in corpus_pipeline.build_sequences(spark, planted).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert (
            sum(piece.length for piece in sequence.pieces)
            == len(token_ids)
            <= SEQUENCE_TOKENS
        )
        for piece in sequence.pieces:
            pieces[piece.doc_id, piece.piece] = token_ids[
                piece.offset : piece.offset + piece.length
            ]
    for (doc_id, _), token_ids in sorted(pieces.items()):
        tokens_by_doc.setdefault(doc_id, []).extend(token_ids)

    encode = Tokenizer.from_file(str(tokenizers / PACKING_TOKENIZER)).encode
    clean_df = read_table(spark, planted, "documents").filter(f"doc_id < {N_CLEAN}")
    assert tokens_by_doc == {
        doc_id: [*encode(text, add_special_tokens=False).ids, END_OF_DOCUMENT]
        for doc_id, text in collect_sorted_rows(clean_df, "doc_id", "text")
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table(spark, SCHEMAS[name], []).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
