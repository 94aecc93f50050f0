"""Detect benchmark contamination in documents with word-level approximate matching.

An item that may differ by k word edits is split into k + 1 pieces, so any occurrence contains at
least one unchanged piece. Exact piece matches identify a few candidate windows, where Myers'
bit-parallel algorithm computes the edit distance. No occurrence within k edits is missed.

The benchmark is broadcast in blocks of bounded size, so the documents are not shuffled.
"""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline_outer, octet_length, pmod, size, xxhash64

from clearwell.functions.arrays import mix64, offsets, concat_ranges, find_run_starts
from clearwell.llm.words import Words, split_normalized_words, hash_words, per_text
from clearwell.storage.scratch import materialize

ERROR_RATE = 0.2
# Approximate size of each broadcast block of benchmark text. Each block needs one corpus scan.
BLOCK_BYTES = 16 << 20

_HITS_PER_BATCH = 200_000
_MATCH_FIELDS = ("item_id", "item_words", "distance", "start_word", "end_word")
_MATCHES_TYPE = pa.list_(pa.struct(dict.fromkeys(_MATCH_FIELDS, pa.int64())))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document row and benchmark item found in its ``text``.

    Texts are compared word by word, ignoring case, punctuation and whitespace. An item matches if
    at most ``error_rate * item_words`` insertions, deletions and substitutions turn it into a span
    of the text. The closest span is reported with its ``distance``, zero-based ``start_word`` and
    exclusive ``end_word``. Ties are broken by the earliest end.

    Null texts and texts without words never match, on either side. Benchmark rows are deduplicated,
    a null ``doc_id`` or ``item_id`` is passed through, and other columns are ignored.
    """
    all_leaks = None
    for matches in _iter_block_matches(documents, benchmark, error_rate, block_bytes):
        # inline_outer stops Spark from inferring a filter on the array that repeats the search.
        leaks = documents.select("doc_id", inline_outer(matches)).dropna(
            subset="distance"
        )
        all_leaks = leaks if all_leaks is None else materialize(all_leaks).union(leaks)
    return all_leaks


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` finds a match, preserving all columns."""
    clean = None
    for matches in _iter_block_matches(documents, benchmark, error_rate, block_bytes):
        clean = (documents if clean is None else materialize(clean)).filter(
            size(matches) == 0
        )
    return clean


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a span of ``text``, and the span's end.

    Ties are broken by the earliest end. Uses Myers' algorithm: each column of the edit distance
    matrix is stored as two bit vectors, marking the cells with a vertical delta of +1 and of -1.
    """
    symbol_masks = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    vertical_pos = full_mask
    vertical_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        eq_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((eq_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | eq_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_bit) - bool(
            horizontal_neg & last_row_bit
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _iter_block_matches(
    documents: DataFrame, benchmark: DataFrame, error_rate: float, block_bytes: int
) -> Iterator[Column]:
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    items = benchmark.select("item_id", "text").dropna(subset="text")
    n_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    n_blocks = ceil(n_bytes / block_bytes)
    return_type = f"array<struct<{': long, '.join(_MATCH_FIELDS)}: long>>"
    for block_id in range(n_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_id
        ).distinct()
        index = _PieceIndex(block.toArrow(), error_rate)
        yield per_text(documents, index, _PieceIndex.search, return_type)


class _PieceIndex:
    """Index of the pieces in a block of benchmark items, keyed by the hash of their words."""

    def __init__(self, items: pa.Table, error_rate: float) -> None:
        words = split_normalized_words(items["text"].combine_chunks())
        self.item_ids = items["item_id"].to_pylist()
        self.words = hash_words(words.vocabulary)[words.codes]
        self.sizes = words.per_text
        self.starts = offsets(words.per_text)
        self.budgets = np.floor(self.sizes * error_rate + 1e-9).astype(np.int64)

        n_pieces = np.minimum(self.budgets + 1, self.sizes)
        item_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
        piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        piece_starts = piece_idx * self.sizes[item_idx] // n_pieces[item_idx]
        lengths = (piece_idx + 1) * self.sizes[item_idx] // n_pieces[
            item_idx
        ] - piece_starts
        self.lengths = set(lengths.tolist())

        # A sparse bitmap of piece prefix hashes prunes most positions after a word or two.
        self.begun = np.zeros(1 << (16 * len(self.words)).bit_length(), bool)
        keys = np.zeros(len(item_idx), np.uint64)
        for depth in range(max(self.lengths, default=0)):
            active = np.flatnonzero(lengths > depth)
            word_hashes = self.words[
                self.starts[item_idx[active]] + piece_starts[active] + depth
            ]
            keys[active] = mix64(keys[active]) + word_hashes if depth else word_hashes
            self.begun[self._slots(keys[active])] = True
        self.keys, self.piece_key = np.unique(keys, return_inverse=True)
        self.piece_item = item_idx
        self.piece_start = piece_starts
        self.first_piece = offsets(n_pieces)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of benchmark item matches for each text."""
        words = split_normalized_words(texts)
        hashes = hash_words(words.vocabulary)[words.codes]
        bounds = offsets(words.per_text).tolist()
        row_matches = [{} for _ in range(len(texts))]
        for row, item, low, high in self._windows(words, hashes):
            pattern = self.words[self.starts[item] : self.starts[item + 1]].tolist()
            window = hashes[low:high].tolist()
            distance, end = find_best_match_end(pattern, window)
            cutoff = (
                row_matches[row][item][2]
                if item in row_matches[row]
                else self.budgets[item] + 1
            )
            if distance < cutoff:
                _, length = find_best_match_end(pattern[::-1], window[:end][::-1])
                end += low - bounds[row]
                row_matches[row][item] = (
                    self.item_ids[item],
                    len(pattern),
                    distance,
                    end - length,
                    end,
                )
        return pa.array(
            [list(matches.values()) for matches in row_matches], _MATCHES_TYPE
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self.begun) - 1)

    def _hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the piece indices and start positions of exact piece matches, in batches of items.

        Many items may share a common phrase, so positions are first found per distinct piece.
        """
        positions, keys = np.arange(len(hashes)), hashes
        hit_key_indices = [positions[:0]]
        starts = [positions[:0]]
        for length in range(1, max(self.lengths, default=0) + 1):
            candidates = np.flatnonzero(self.begun[self._slots(keys)])
            positions = positions[candidates]
            keys = keys[candidates]
            if length in self.lengths:
                key_indices = self.keys.searchsorted(keys)
                is_piece = self.keys.take(key_indices, mode="clip") == keys
                hit_key_indices.append(key_indices[is_piece])
                starts.append(positions[is_piece])
            keys = mix64(keys) + hashes.take(positions + length, mode="clip")

        hit_key_indices = np.concatenate(hit_key_indices)
        starts = np.concatenate(starts)[np.argsort(hit_key_indices)]
        hits_per_key = np.bincount(hit_key_indices, minlength=len(self.keys))
        first_hit = offsets(hits_per_key)[self.piece_key]
        n_hits = hits_per_key[self.piece_key]
        batch_ids = (
            offsets(n_hits)[self.first_piece[self.piece_item]] // _HITS_PER_BATCH
        )
        for batch in np.split(
            np.arange(len(batch_ids)), find_run_starts(batch_ids)[1:]
        ):
            yield np.repeat(batch, n_hits[batch]), starts[
                concat_ranges(first_hit[batch], n_hits[batch])
            ]

    def _windows(self, words: Words, hashes: np.ndarray) -> Iterator[list[int]]:
        """Yield each candidate window's text index, item index and word range, merging overlaps."""
        bounds = offsets(words.per_text)
        for pieces, positions in self._hits(hashes):
            rows = bounds.searchsorted(positions, "right") - 1
            items = self.piece_item[pieces]
            starts = positions - self.piece_start[pieces]
            lows = np.maximum(starts - self.budgets[items], bounds[rows])
            highs = np.minimum(
                starts + self.sizes[items] + self.budgets[items], bounds[rows + 1]
            )
            order = np.lexsort((starts, rows, items))
            rows = rows[order]
            items = items[order]
            lows = lows[order]
            highs = highs[order]
            is_start = np.ones(len(order), bool)
            is_start[1:] = (items[1:] != items[:-1]) | (lows[1:] >= highs[:-1])
            merged = (
                rows[is_start],
                items[is_start],
                lows[is_start],
                highs[np.roll(is_start, -1)],
            )
            yield from np.column_stack(merged).tolist()
