"""Dictionary-encode the words in a batch of texts so that each distinct word is processed once."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from clearwell.functions.arrays import offsets, concat_ranges

# Target amount of text that a task processes at a time. A single longer text is never split.
CHUNK_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_NON_WORD_PATTERN = r"[^\pL\pM\pN\n]+"
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


class Words(NamedTuple):
    """The words of a batch of texts, flattened and encoded as indices into a vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def total(self, vocab_counts: np.ndarray) -> np.ndarray:
        """Given one count per vocabulary entry, sum the counts over the words of each text."""
        return np.diff(offsets(vocab_counts[self.codes])[offsets(self.per_text)])


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and lowercase A-Z. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != encoded.dictionary.index("").as_py()
    word_counts = np.diff(offsets(is_word)[word_lists.offsets.to_numpy()])
    return Words(encoded.dictionary, codes[is_word], word_counts)


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercased, NFKC-normalized alphanumeric words, dropping punctuation.

    In scripts that are written without spaces, each character is a word.
    """
    raw = split_words(texts)
    # Running a regex over one newline-delimited string is far cheaper than over many short ones.
    lines = pc.utf8_lower(pc.utf8_normalize(concat_texts(raw.vocabulary, "\n"), "NFKC"))
    lines = pc.replace_substring_regex(lines, _NON_WORD_PATTERN, " ")
    lines = pc.replace_substring_regex(lines, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    parts = split_words(pc.split_pattern(lines, "\n").flatten())
    indices = concat_ranges(
        offsets(parts.per_text)[raw.codes], parts.per_text[raw.codes]
    )
    return Words(parts.vocabulary, parts.codes[indices], raw.total(parts.per_text))


def split_at_word_starts(
    texts: pa.Array, starts_word: Callable[[np.ndarray], np.ndarray]
) -> Words:
    """Split texts before each UTF-8 byte flagged by ``starts_word``, preserving their content.

    The predicate runs on the concatenated texts, so a flag on a text's last byte is ignored: it
    may have been triggered by the next text.
    """
    texts = texts.fill_null("")
    data = concat_texts(texts, "")[0].as_buffer()
    bounds = offsets(pc.binary_length(texts).to_numpy())
    is_boundary = np.append(starts_word(np.frombuffer(data, np.uint8)), True)
    is_boundary[bounds - 1] = False
    is_boundary[bounds] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data
    )
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(np.searchsorted(word_offsets, bounds)),
    )


def concat_texts(texts: pa.Array, separator: str) -> pa.Array:
    """Join all texts with ``separator`` into a single-element array."""
    list_array = pa.ListArray.from_arrays([0, len(texts)], texts)
    return pc.binary_join(list_array, pa.scalar(separator, texts.type))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def iter_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with about ``limit`` bytes of text each."""
    byte_offsets = offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    n_chunks = byte_offsets[-1] // limit + 1
    chunk_ids = byte_offsets[:-1] * n_chunks // (byte_offsets[-1] + 1)
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    ):
        yield slice(start, stop)
        # Arrow's pool retains freed memory, which NumPy cannot use until it is released.
        pa.default_memory_pool().release_unused()


def limit_arrow_batch_size(documents: DataFrame) -> None:
    """Cap Arrow batches at about two chunks of text, unless the session already sets a limit.

    Spark's default batch is eight times as large, and several copies of it are held off-heap.
    """
    conf = documents.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, int(1.9 * CHUNK_BYTES))


def sanitize_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8("text").alias("text")


def per_text(
    documents: DataFrame,
    model: Any,
    func: Callable[[Any, pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func(model, texts)`` to ``text`` as an Arrow UDF and return the resulting column.

    The model must be small enough to broadcast. Only ``text`` is sent to Python, where it is
    processed in chunks; the other columns stay in the JVM.
    """
    limit_arrow_batch_size(documents)
    # A plain broadcast pickles classes by reference, and executors may be unable to import them.
    broadcast_func = documents.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(partial(func, model))
    )

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply_model = cloudpickle.loads(broadcast_func.value)
        for texts in batches:
            yield pa.concat_arrays(
                [apply_model(texts[chunk]) for chunk in iter_chunks(texts)]
            )

    return arrow_udf(apply_in_chunks, return_type)(sanitize_utf8_text())
