"""Batch-encode texts to token ids with a tokenizer in the ``tokenizers`` library's JSON format."""

import json
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clearwell.functions.arrays import offsets
from clearwell.llm.words import split_at_word_starts, concat_texts

_REMEMBERED_BYTES = 12 << 20

# UTF-8 lead bytes of ASCII and Unicode whitespace.
_WHITESPACE_LEAD_BYTES = (*range(ord(" ") + 1), 0xC2, 0xE1, 0xE2, 0xE3)
# A byte-level vocabulary maps printable bytes to themselves and the rest to U+0100 onwards.
_IS_PRINTABLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_PRINTABLE, range(256), 255 + np.cumsum(~_IS_PRINTABLE)
).astype("<u2")
# Words of Latin, Greek and Cyrillic letters, which stay a single pre-token in any Unicode version.
_PLAIN_WORD = r"^ ?[^\PL\x{0500}-\x{10FFFF}]+$"


def supports_word_encoding(tokenizer_json: str) -> bool:
    """Return whether this is a byte-level tokenizer that ``WordEncoder`` can safely replace."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    context_sensitive_flags = ("lstrip", "rstrip", "single_word")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            set(token["content"]) & set(" \n.,")
            or any(map(token.get, context_sensitive_flags))
            for token in config["added_tokens"]
        )
    )


class TextEncoder:
    """Encodes each text by passing it to the tokenizer unchanged."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return each text's token ids without adding special tokens. Nulls give empty lists."""
        encode = self._tokenizer.encode
        return _to_list_array(
            encode(text or "", add_special_tokens=False).ids for text in texts.tolist()
        )


class WordEncoder(TextEncoder):
    """Produces the same ids as ``TextEncoder`` several times faster by caching them per word."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        self._words = pa.array([], pa.large_string())
        self._ids = _to_list_array([])
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        special_bytes = [
            *_WHITESPACE_LEAD_BYTES,
            *(token.content.encode()[0] for token in added_tokens),
        ]
        self._is_ordinary = ~np.isin(range(256), special_bytes)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        words = split_at_word_starts(texts, self._starts_word)
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        cache_indices = np.array(
            pc.index_in(words.vocabulary, self._words).fill_null(-1)
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(words.vocabulary.take(misses), _PLAIN_WORD)
        )
        for indices, encode in (
            (misses[is_plain], self._merge),
            (misses[~is_plain], super().encode),
        ):
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            self._words = pa.concat_arrays(
                [self._words, words.vocabulary.take(indices)]
            )
            self._ids = pa.concat_arrays(
                [self._ids, encode(words.vocabulary.take(indices))]
            )
        ids_per_word = self._ids.take(cache_indices[words.codes])
        bounds = ids_per_word.offsets.take(offsets(words.per_text))
        return pa.LargeListArray.from_arrays(bounds, ids_per_word.values)

    def _merge(self, plain_words: pa.Array) -> pa.LargeListArray:
        """Encode words that need no pre-tokenization by calling the model directly."""
        data = np.frombuffer(concat_texts(plain_words, "!")[0].as_buffer(), np.uint8)
        byte_level_words = (
            _BYTE_TO_UNICODE[data]
            .tobytes()
            .decode("utf-16-le")
            .split("!")[: len(plain_words)]
        )
        tokenized = map(self._tokenizer.model.tokenize, byte_level_words)
        return _to_list_array([token.id for token in tokens] for tokens in tokenized)

    def _starts_word(self, data: np.ndarray) -> np.ndarray:
        """Mark positions where the tokenizer always splits and both sides encode independently."""
        starts = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        spaces = spaces[self._is_ordinary[data.take(spaces + 1, mode="clip")]]
        starts[spaces] = True
        starts[spaces[data[spaces] == ord("\n")] + 1] = True
        punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        starts[punctuation[np.strings.isalpha(data[punctuation - 1].view("S1"))]] = True
        return starts[:-1]


def _to_list_array(id_lists: Iterable[list[int]]) -> pa.LargeListArray:
    flat_ids, bounds = [], [0]
    for ids in id_lists:
        flat_ids += ids
        bounds.append(len(flat_ids))
    return pa.LargeListArray.from_arrays(
        np.array(bounds), np.array(flat_ids, np.uint32)
    )
