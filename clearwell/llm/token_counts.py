"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a text. The Viterbi pass over these
matches stores only the best score and its piece count at each position, so it needs no lattice or
backtracking. Scores are summed in double precision, and ties go to the longer last piece, matching
the unigram model of the ``tokenizers`` library.
"""

import re
from collections.abc import Mapping
from math import inf, log
from pathlib import Path
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from clearwell.llm.words import split_at_word_starts, per_text

# SentencePiece's space marker, and its penalty for unknown pieces relative to the lowest score.
SPACE_SIGN = "▁"
UNKNOWN_PENALTY = 10.0

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 32


class UnigramCounter:
    """Counts the pieces in the best segmentation of a text, given each piece's log probability.

    With ``byte_fallback``, an out-of-vocabulary character counts as one token per UTF-8 byte;
    without it, a run of such characters is one token. ``normalizer`` is applied first, if given.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool = False,
        normalizer: SentencePieceProcessor | None = None,
    ) -> None:
        self.scores = dict(scores)
        self._byte_fallback = byte_fallback
        self._normalizer = normalizer
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(
                piece.replace(SPACE_SIGN, " "), (len(piece), score)
            )
        self._automaton.make_automaton()
        self._alphabet = {piece for piece in self._automaton if len(piece) == 1}
        fuses_spaces = not (byte_fallback or " " in self._alphabet)
        self._spans_words = fuses_spaces or any(
            re.search("[^ ] ", piece) for piece in self._automaton
        )
        self._counted: dict[str, int] = {}

    @classmethod
    def from_sentencepiece(cls, model_file: str | Path) -> Self:
        """Load the non-special pieces, normalizer and byte fallback of a SentencePiece model.

        A BPE model stores merge ranks instead of scores. These are converted to log probabilities
        using Zipf's law, giving a unigram tokenizer that approximates the model's token counts.
        """
        model = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = [model.get_score(piece_id) for piece_id in regular_ids]
        if all(score.is_integer() for score in scores):
            total = sum(1 / (piece_id + 1) for piece_id in regular_ids)
            scores = np.float32(
                [-log((piece_id + 1) * total) for piece_id in regular_ids]
            ).tolist()
        vocabulary = dict(zip(model.id_to_piece(regular_ids), scores))
        return cls(vocabulary, any(map(model.is_byte, ids)), model)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text.

        If no token spans a word boundary, every segmentation splits between words, so each
        distinct word is counted independently.
        """
        strings = texts.fill_null("").to_pylist()
        if self._normalizer is not None:
            strings = map(self._normalizer.normalize, strings)
        normalized = pa.array(
            [text.replace(SPACE_SIGN, " ") for text in strings], pa.large_string()
        )
        words = split_at_word_starts(normalized, self._starts_word)
        if len(self._counted) > _MAX_CACHED_WORDS:
            self._counted.clear()
        get_cached_count = self._counted.get
        distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
        counts = [
            get_cached_count(word) or self._viterbi(word) for word in distinct_words
        ]
        return pa.array(words.total(np.array(counts, np.int64)))

    def _starts_word(self, data: np.ndarray) -> np.ndarray:
        is_space = data == ord(" ")
        return is_space & ~np.roll(is_space, 1) & (not self._spans_words)

    def _viterbi(self, word: str) -> int:
        # Matches are ordered by end position, longest first, and ties keep the earlier match.
        matches, unknown_positions = self._automaton.iter(word), ()
        if not self._alphabet.issuperset(word):
            unknown_positions = {
                i for i, char in enumerate(word) if char not in self._alphabet
            }
            unknown_matches = [(i, (1, self._unknown_score)) for i in unknown_positions]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        best_scores = [0.0] + [-inf] * len(word)
        piece_counts = [0] * (len(word) + 1)
        unknown_run_end = None
        for last_index, (length, score) in matches:
            end = last_index + 1
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end], piece_counts[end] = (
                    score,
                    piece_counts[end - length] + 1,
                )
                if length == 1 and last_index in unknown_positions:
                    if self._byte_fallback:
                        piece_counts[end] += (
                            len(word[last_index].replace(" ", SPACE_SIGN).encode()) - 1
                        )
                    elif unknown_run_end == last_index:
                        piece_counts[end] -= 1
                    unknown_run_end = end
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._counted[word] = piece_counts[-1]
        return piece_counts[-1]


def count_tokens(
    documents: DataFrame, counter: UnigramCounter, output_col: str = "n_tokens"
) -> DataFrame:
    """Add or replace ``output_col`` with the token count of each row's full ``text``.

    A null or empty text has zero tokens. BOS and EOS tokens are not counted, and control token
    strings are treated as plain text.
    """
    return documents.withColumn(
        output_col, per_text(documents, counter, UnigramCounter.count, "long")
    )
