"""Pack tokenized documents into as few fixed-length training sequences as possible.

The planner only receives a histogram of piece lengths. Its plan maps the n-th piece of each length
to a sequence and offset, so Spark only needs to rank the pieces within each length.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clearwell.functions.arrays import offsets, concat_ranges
from clearwell.llm.packing_plan import Configuration, plan_sequences
from clearwell.llm.token_ids import TextEncoder, WordEncoder, supports_word_encoding
from clearwell.llm.words import iter_chunks, limit_arrow_batch_size, sanitize_utf8_text
from clearwell.session import get_shuffle_partitions
from clearwell.storage.scratch import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_COLUMNS = ["length", "low", "high", "copies", "first_sequence", "first_offset"]


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents longer than ``capacity``.

    Each piece has a ``doc_id``, a zero-based ``piece`` index, the ``start`` and ``length`` of its
    tokens, and their ``ids`` as little-endian 32-bit integers. Only a document's first piece can be
    shorter than ``capacity``. Null text is treated as empty and yields one piece containing
    ``end_id``. Rows with null or duplicate ids are still processed; other columns are ignored.
    ``tokenizer_file`` uses the JSON format of the ``tokenizers`` library and only needs to exist on
    the driver.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    limit_arrow_batch_size(documents)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    definition_bc = documents.sparkSession.sparkContext.broadcast(definition)
    tokenize = partial(
        _tokenize_and_split_batches,
        definition_bc,
        supports_word_encoding(definition),
        capacity,
        end_id,
    )
    return documents.select(
        col("doc_id").cast("long"), sanitize_utf8_text()
    ).mapInArrow(tokenize, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` for its ``length`` tokens.

    Sequences are numbered from 0 and filled contiguously from offset 0. Duplicate rows each get
    their own position, and existing columns with either output name are replaced. Rows of equal
    length are ordered by a content hash, so the result is deterministic. Raises ``ValueError`` if
    any length is null, below 1 or above ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    staged = materialize(pieces.select("length", struct("*").alias("row")))
    # Lengths may be heavily skewed toward full pieces, so salt each length before ranking.
    row_hash = xxhash64(col("row").cast("string"))
    salted = staged.withColumns(
        {"lot": row_hash, "slice": pmod(row_hash, get_shuffle_partitions(pieces))}
    )
    counts = materialize(salted.groupBy("length", "slice").count())

    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in counts.groupBy(valid_length).sum("count").collect():
        if length is None:
            raise ValueError(f"{count} pieces do not have 1 to {capacity} tokens")
        histogram[length] = count
    slots = pieces.sparkSession.createDataFrame(
        _slots(plan_sequences(histogram, capacity))
    )

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    base_ranks = counts.select(
        "length", "slice", (running_total - col("count")).alias("base")
    )
    row_num = row_number().over(Window.partitionBy("length", "slice").orderBy("lot"))
    ranked = salted.join(base_ranks, ["length", "slice"]).withColumn(
        "rank", col("base") + row_num - 1
    )
    # Safe to broadcast: the plan has a bounded number of configurations per length up to capacity.
    assigned = ranked.join(broadcast(slots), "length").filter(
        "low <= rank AND rank < high"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - low) DIV copies AS sequence_id",
        "first_offset + (rank - low) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and ``pieces`` metadata."""
    entry = struct(struct("offset", "length", "doc_id", "piece").alias("place"), "ids")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(entry)).alias("all")
    )
    ids = aggregate("all.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids))
    return grouped.select(
        "sequence_id", ids.alias("ids"), col("all.place").alias("pieces")
    )


def _slots(plan: Counter[Configuration]) -> pa.Table:
    """Build a lookup table of the piece rank range assigned to each configuration and length."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for configuration, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in Counter(configuration).items():
            start_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + n_sequences * copies,
            )
            rows.append(
                (length, start_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += length * copies
        sequence_id += n_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), _SLOT_COLUMNS)


def _tokenize_and_split_batches(
    definition: Broadcast,
    by_word: bool,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = (WordEncoder if by_word else TextEncoder)(definition.value)
    for block in (
        batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
    ):
        encoded = encoder.encode(block["text"])
        ids = np.insert(
            np.asarray(encoded.values, "<u4"), encoded.offsets.to_numpy()[1:], end_id
        )
        n_tokens = encoded.value_lengths().to_numpy() + 1
        n_pieces = -(-n_tokens // capacity)
        row_idx = np.repeat(np.arange(len(n_tokens)), n_pieces)
        piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        end = n_tokens[row_idx] - (n_pieces[row_idx] - 1 - piece_idx) * capacity
        length = np.minimum(end, capacity)
        buffers = [
            None,
            pa.py_buffer(offsets(length) * ids.itemsize),
            pa.py_buffer(ids),
        ]
        packed = pa.Array.from_buffers(pa.large_binary(), len(row_idx), buffers)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": packed.cast(pa.binary()),
            }
        )
