"""Language identification using a bit-sliced Bloom filter of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions, and
each slot stores a bitmask of languages, so ANDing a few slots gives every language that contains an
n-gram. A text is assigned the language with the highest n-gram hit rate, after correcting for each
filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clearwell.functions.arrays import factorize, mix64, sum_by_group
from clearwell.llm.words import (
    iter_chunks,
    split_normalized_words,
    concat_texts,
    limit_arrow_batch_size,
    per_text,
    sanitize_utf8_text,
)
from clearwell.operators.joins import join_skewed
from clearwell.storage.scratch import materialize, release

UNDETERMINED = "und"
# With the default number of slots, the filter takes half a megabyte per language.
MAX_LANGUAGES = 512

_NGRAM_ORDERS = (3, 4)
_NUM_HASHES = 3
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageFilter:
    """Bloom filter with one bitmask per slot over ``languages``, largest training set first."""

    languages: list[str]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def holders(self, ngrams: np.ndarray) -> np.ndarray:
        """Return, for each n-gram, a bitmask of the languages whose filter contains it."""
        probes = [
            self.slots[slot_idx] for slot_idx in _hash_to_slots(ngrams, len(self.slots))
        ]
        return np.bitwise_and.reduce(probes)

    def identify(self, texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        ngrams, ngram_idx, word_idx = _extract_ngrams(words.vocabulary)
        masks = self.holders(ngrams).take(ngram_idx, axis=0)
        n_words = len(words.vocabulary)
        ngram_counts = np.maximum(
            words.total(np.bincount(word_idx, minlength=n_words)), 1
        )
        scores = np.zeros((len(self.languages) + 1, len(texts)))
        for bit, fp_rate in enumerate(self.false_positive_rates):
            is_set = masks[:, bit // 8] >> bit % 8 & 1
            hits = words.total(sum_by_group(word_idx, is_set, n_words))
            scores[bit] = np.clip((hits / ngram_counts - fp_rate) / (1 - fp_rate), 0, 1)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        has_letter = has_letter.to_numpy(zero_copy_only=False)
        predicted_idx = np.where(has_letter, scores.argmax(axis=0), len(self.languages))
        columns = [
            pa.array([*self.languages, UNDETERMINED]).take(predicted_idx),
            pa.array(scores.max(axis=0) * has_letter),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])


def fit_language_filter(
    examples: DataFrame,
    min_freq: float = 2e-6,
    min_ratio: float = 0.2,
    n_slots: int = 1 << 22,
) -> LanguageFilter:
    """Fit a filter on the ``text`` of rows with a non-null ``lang``, including duplicate rows.

    An n-gram is typical of a language if its relative frequency there is at least ``min_freq``, and
    at least ``min_ratio`` times its relative frequency in any other language. The first condition
    keeps the filter sparse by limiting each language to 1 / ``min_freq`` n-grams. The second
    excludes quotations and boilerplate. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    limit_arrow_batch_size(examples)
    labeled = examples.dropna(subset=["lang", "text"]).select(
        "lang", sanitize_utf8_text()
    )
    partial_counts = labeled.mapInArrow(_count_ngrams, "lang string, gram long, n long")
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    if totals.count() > MAX_LANGUAGES:
        raise ValueError(f"lang names more than {MAX_LANGUAGES} languages")
    freq = col("n") / col("total")
    frequent = join_skewed(counts, totals, ["lang"]).filter(freq >= min_freq)
    typical = frequent.withColumn(
        "highest", F.max(freq).over(Window.partitionBy("gram"))
    )
    typical = typical.filter(freq >= min_ratio * col("highest"))
    bloom_filters = typical.groupBy("lang").applyInArrow(
        lambda ngrams: _build_bloom_filter(ngrams, n_slots),
        "lang string, total long, bits binary",
    )
    profiles = bloom_filters.toArrow().sort_by(
        [("total", "descending"), ("lang", "ascending")]
    )
    release(counts)

    slots = np.zeros((n_slots, len(profiles) // 8 + 1), np.uint8)
    fp_rates = np.zeros(len(profiles))
    for bit, packed in enumerate(profiles["bits"]):
        is_set = np.unpackbits(
            np.frombuffer(packed.as_buffer(), np.uint8), count=n_slots
        )
        slots[:, bit // 8] |= is_set << bit % 8
        fp_rates[bit] = is_set.mean() ** _NUM_HASHES
    return LanguageFilter(profiles["lang"].to_pylist(), slots, fp_rates)


def identify_languages(
    documents: DataFrame, model: LanguageFilter, output_col: str = "language"
) -> DataFrame:
    """Add the predicted language as the struct ``output_col``, replacing any column of that name.

    ``lang`` is the most likely language of the whole ``text``, and ``score`` is the fraction of the
    text's n-grams that are typical of it. Ties go to the language with the most training text. The
    result is ``und`` with score 0 if the text is null or has no letters, or if the model is empty.
    """
    return_type = "struct<lang: string, score: double>"
    prediction = per_text(documents, model, LanguageFilter.identify, return_type)
    return documents.withColumn(output_col, prediction)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in iter_chunks(texts):
                words = split_normalized_words(texts[chunk])
                ngrams, ngram_idx, word_idx = _extract_ngrams(words.vocabulary)
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                counts = sum_by_group(ngram_idx, word_counts[word_idx], len(ngrams))
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
                )


def _build_bloom_filter(ngrams: pa.Table, n_slots: int) -> pa.Table:
    """Build one language's Bloom filter and return it as a single row with packed bits."""
    is_set = np.zeros(n_slots, bool)
    is_set[np.concatenate(_hash_to_slots(ngrams["gram"].to_numpy(), n_slots))] = True
    bits = pa.array([np.packbits(is_set).tobytes()])
    return ngrams.select(["lang", "total"])[:1].append_column("bits", bits)


def _extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, plus the n-gram index and word index of each occurrence.

    Words are padded with a space at each end. N-grams containing digits are excluded because digits
    carry no language signal.
    """
    padded_text = f" {concat_texts(words, ' ')[0].as_py()} "
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    is_non_digit = (code_points < ord("0")) | (code_points > ord("9"))
    word_idx = np.cumsum(code_points == _SPACE) - 1
    keys = code_points.astype(np.int64)
    is_valid = is_non_digit
    ngram_keys = []
    ngram_word_idx = []
    for offset in range(1, max(_NGRAM_ORDERS)):
        keys = keys[:-1] * 0x110001 + code_points[offset:]
        is_valid = is_valid[:-1] & is_non_digit[offset:]
        if offset > 1:
            is_valid &= code_points[offset - 1 : -1] != _SPACE
        if offset + 1 in _NGRAM_ORDERS:
            ngram_keys.append(keys[is_valid])
            ngram_word_idx.append(word_idx[: len(keys)][is_valid])
    return *factorize(np.concatenate(ngram_keys)), np.concatenate(ngram_word_idx)


def _hash_to_slots(ngrams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    """Compute the slot indices of each n-gram using double hashing."""
    hashed = mix64(ngrams).view(np.int64)
    return [
        (hashed + probe * (hashed >> 32 | 1)) % n_slots for probe in range(_NUM_HASHES)
    ]
