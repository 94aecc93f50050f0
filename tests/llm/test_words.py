import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from clearwell.llm import shards
from clearwell.llm.words import (
    iter_chunks,
    split_at_word_starts,
    split_normalized_words,
    split_words,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def decode_words(words):
    word_iter = iter(words.vocabulary.take(words.codes).to_pylist())
    return [[next(word_iter) for _ in range(count)] for count in words.per_text]


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, [None], []])
def test_splits_words_on_ascii_whitespace(texts):
    expected = [
        [word.decode() for word in (text or "").encode().lower().split()]
        for text in texts
    ]
    assert (
        decode_words(split_words(pa.array(["skipped", *texts], pa.string())[1:]))
        == expected
    )


def test_normalization_ignores_case_punctuation_and_unicode_form():
    texts = ["L'ÉTÉ,\u00a0ﬁn—42!", "l e\u0301te\u0301 fin 42", "... !", None, "日本 a"]
    first, second, *others = decode_words(split_normalized_words(pa.array(texts)))
    assert first == second and len(first) == 4
    assert others == [[], [], ["日", "本", "a"]]


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, [None], []])
def test_split_at_word_starts_preserves_all_characters(texts):
    words = decode_words(
        split_at_word_starts(
            pa.array(texts, pa.string()), lambda data: data == ord(" ")
        )
    )
    assert words == [re.findall(" [^ ]*|[^ ]+", text or "") for text in texts]


def test_chunks_cover_all_rows_without_splitting_texts():
    texts = pa.array(["a" * 4, None, "b" * 50, "c", "d" * 7, "", "e" * 7])
    chunks = [texts[chunk].to_pylist() for chunk in iter_chunks(texts, limit=10)]
    assert len(chunks) > 2 and sum(chunks, []) == texts.to_pylist()


def test_scattered_records_reach_target_shards_unchanged():
    record_type = shards.ScatterRecordType(
        "test", signed=np.int64, unsigned=np.uint64, real=np.float32
    )
    columns = {
        "signed": np.array([-1, 0, 65_534, 65_535, 2**62]),
        "unsigned": np.array([2**64 - 1, 65_535, 7, 65_536, 0], np.uint64),
        "real": np.array([0.5, -2, 0, np.inf, 65_535], np.float32),
    }
    target_shards = np.array([2**40, 3, 2**40, 3, 0])
    packed_table = pa.table(record_type.pack(target_shards, **columns))
    assert packed_table["shard"].to_pylist() == [0, 3, 2**40]
    for index, shard in enumerate(packed_table["shard"].to_pylist()):
        for name, values in vars(
            record_type.unpack(packed_table.slice(index, 1))
        ).items():
            assert values.tolist() == columns[name][target_shards == shard].tolist()


def test_map_blocks_is_independent_of_row_order_within_partition(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    record_type = shards.SingleShardRecordType("ids", doc_id=np.int64)

    def pack_doc_ids(block_id, block):
        yield record_type.pack(block_id, doc_id=block["doc_id"])

    def collect_blocks(sort_order):
        sorted_df = documents(spark, EDGE_CASE_TEXTS * 5).sortWithinPartitions(
            sort_order
        )
        passthrough_df = sorted_df.mapInArrow(lambda batches: batches, sorted_df.schema)
        return shards.map_blocks(passthrough_df, 1, pack_doc_ids).collect()

    assert collect_blocks(desc("doc_id")) == collect_blocks(F.hash("doc_id"))
