"""Joins that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence
from uuid import uuid4

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from clearwell.functions.expressions import quoted

# Maximum number of id bitmap words to broadcast: 64 MB, covering up to 256 million ids.
MAX_BROADCAST_WORDS = 4_000_000

# This many keys per word gives the Bloom filter a false positive rate of about 1%.
_BLOOM_KEYS_PER_WORD = 4
BLOOM_FILTER_WORDS = 1_000_000

# Temporary column names, with random suffixes to avoid collisions with input columns.
_KEY_HASH, _WORD, _BITS = (
    f"_{name}_{uuid4().hex[:8]}" for name in ("key_hash", "word", "bits")
)


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a lookup table with few rows per key.

    Spark broadcasts ``lookup`` only if it estimates it to be small. Otherwise adaptive query
    execution splits the skewed partitions of ``rows``, but only when both sides come directly from
    a shuffle and no later step relies on the join's partitioning. A ``groupBy`` on the same keys
    before or after the join silently disables this. Adding a hash of the keys as an extra join key
    gives the join its own partitioning, so skewed partitions can always be split.
    """
    key_hash = xxhash64(*keys)
    left = rows.withColumn(_KEY_HASH, key_hash)
    right = lookup.withColumn(_KEY_HASH, key_hash)
    return left.join(right, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, sieve_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on the columns of ``keys_df``.

    This lets most rows skip the shuffle of an exact join when there are too many keys to broadcast.
    Only a Bloom filter is broadcast, with three bits per key in at most ``sieve_words`` words; its
    false positive rate rises as it fills. Rows with equal keys always end up in the same output.
    ``keys_df`` is read multiple times, so it should be materialized.
    """
    n_words = min(keys_df.count() // _BLOOM_KEYS_PER_WORD + 1, sieve_words)
    key_hash = f"xxhash64({', '.join(map(quoted, keys_df.columns))}) AS {_KEY_HASH}"
    word_index = pmod(shiftright(_KEY_HASH, 18), lit(n_words)).alias(_WORD)
    bit_positions = (
        f"int(shiftright({_KEY_HASH}, {shift}) & 63)" for shift in (0, 6, 12)
    )
    bit_mask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = (
        keys_df.selectExpr(key_hash)
        .groupBy(word_index)
        .agg(bit_or(bit_mask).alias(_BITS))
    )
    hashed = rows.selectExpr("*", key_hash).select("*", word_index)
    joined = hashed.join(broadcast(bloom_filter), _WORD, "left")
    may_match = col(_BITS).bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    temp_columns = (_KEY_HASH, _WORD, _BITS)
    return joined.filter(may_match).drop(*temp_columns), joined.filter(~may_match).drop(
        *temp_columns
    )


def where_id_in(
    rows: DataFrame,
    ids_df: DataFrame,
    key: str,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return the rows whose integer ``key`` is in ``ids_df``, for rows too expensive to shuffle.

    Ids are mostly consecutive, so they are packed into a bitmap of 64-bit words. If the bitmap is
    small enough, it is broadcast and the scan skips data outside the id range. Otherwise this
    falls back to a regular semi-join.
    """
    word_index = expr(f"shiftright(bigint({quoted(key)}), 6)").alias(_WORD)
    bit_mask = expr(f"shiftleft(1L, int({quoted(key)} & 63))")
    bitmap = ids_df.groupBy(word_index).agg(bit_or(bit_mask).alias(_BITS)).dropna()
    local_bitmap = bitmap.limit(max_broadcast_words + 1).toArrow()
    if local_bitmap.num_rows <= max_broadcast_words:
        min_word, max_word = (
            bound or 0 for bound in pc.min_max(local_bitmap[_WORD]).as_py().values()
        )
        in_range = rows.filter(
            col(key).between(min_word * 64, max_word * 64 + 63)
        ).select("*", word_index)
        joined = in_range.join(
            broadcast(rows.sparkSession.createDataFrame(local_bitmap)), _WORD
        )
    else:
        joined = join_skewed(rows.select("*", word_index), bitmap, [_WORD])
    return joined.filter(col(_BITS).bitwiseAND(bit_mask) != 0).select(*rows.columns)
