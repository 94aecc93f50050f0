"""64-bit SimHash fingerprints and near-duplicate search, using only built-in Spark functions.

Each term casts a weighted vote for the bits set in its hash and against the unset bits, so similar
texts get fingerprints with a small Hamming distance (Charikar, 2002). Two fingerprints that differ
in at most r bits differ in at most r blocks, so one table per combination of key blocks finds
every such pair with an equi-join (Manku, Jain and Das Sarma, 2007).
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from clearwell.functions.expressions import ColumnOrName, as_column
from clearwell.operators.joins import join_skewed
from clearwell.session import get_shuffle_partitions
from clearwell.storage.scratch import materialize

BITS = 64
# Texts at a Jaccard similarity of 0.8 differ in about 10 bits, and unrelated ones in about 32. This
# radius gives a recall of five in six and a false positive rate of one in four million; each extra
# bit would roughly quadruple the false positives.
RADIUS = 12
# Two key blocks give 91 tables. A third would give 455, each with one row per fingerprint.
KEY_BLOCKS = 2
# Buckets with more fingerprints than this are salted into slices of about this size.
SLICE_ROWS = 2_000

# Each long packs the vote counters for two bits, so 32 sums cover all 64 bits.
_HALF_BITS = BITS // 2
_BOTH_HALVES = 1 << _HALF_BITS | 1


def fingerprint_texts(
    rows: DataFrame, keys: Sequence[str] = ("doc_id",), shingle_size: int = 5
) -> DataFrame:
    """Return one row per ``keys`` value, with the ``fingerprint`` of its full ``text`` as a long.

    Terms are lowercased shingles of ``shingle_size`` words; a shorter text is a single shingle.
    Each occurrence has a weight of 1 to 8, one per eight bytes, because shingles of short words
    are the most common. A tied vote gives a 0 bit, so a null or blank text has fingerprint 0.
    Rows with equal keys, including null, are aggregated together, so duplicating a row does not
    change its fingerprint. Other columns are ignored.
    """
    words = array_remove(split(lower(coalesce("text", lit(""))), r"\s+"), "")
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    words_df = rows.select(*keys, words).toDF(*key_aliases, "words")
    last_start = greatest(size("words") - shingle_size, lit(0))
    starts_df = words_df.withColumn("start", explode(sequence(lit(0), last_start)))

    shingle = [get("words", col("start") + i) for i in range(shingle_size)]
    n_bytes = sum(coalesce(octet_length(word), lit(0)) for word in shingle)
    weight = least(shiftright(n_bytes + 7, 3), lit(8))
    terms_df = starts_df.select(
        *key_aliases, xxhash64(*shingle).alias("hash"), weight.alias("weight")
    )

    sum_exprs = (
        f"sum((shiftright(hash, {bit}) & {_BOTH_HALVES}) * weight)"
        for bit in range(_HALF_BITS)
    )
    votes_df = terms_df.groupBy(*key_aliases).agg(
        F.sum("weight").alias("total"), expr(f"array({', '.join(sum_exprs)}) AS ayes")
    )

    def append_bit(acc: Column, bit: Column) -> Column:
        packed = get("ayes", bit % _HALF_BITS)
        votes = when(bit < _HALF_BITS, packed % (1 << _HALF_BITS)).otherwise(
            shiftright(packed, _HALF_BITS)
        )
        return shiftleft(acc, 1).bitwiseOR((2 * votes > col("total")).cast("long"))

    bits_descending = sequence(lit(BITS - 1), lit(0))
    fingerprint = aggregate(bits_descending, lit(0).cast("long"), append_bit)
    return votes_df.select(*key_aliases, fingerprint).toDF(*keys, "fingerprint")


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - bit_count(as_column(left).bitwiseXOR(as_column(right))) / BITS


def find_pairs_within_radius(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    key_blocks: int = KEY_BLOCKS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return all ``fingerprint`` pairs ``a`` < ``b`` with a Hamming ``distance`` <= ``radius``.

    Fingerprints are deduplicated and nulls dropped. The bits are split into ``radius + key_blocks``
    blocks; more key blocks give more tables with smaller buckets, without changing the result.
    """
    tables = _BlockTables(fingerprints, radius, key_blocks, slice_rows)
    pairs_df = tables.join(*tables.sides(), "inner")
    return pairs_df.filter("a < b").selectExpr("a", "b", "bit_count(a ^ b) AS distance")


def count_neighbours(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    key_blocks: int = KEY_BLOCKS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add ``n_neighbours``, the number of other rows whose ``fingerprint`` is within ``radius``.

    The count is null for a null fingerprint and replaces any existing column of that name. The
    input is read several times, so it should be materialized. Pairs are compared without being
    expanded into rows: each fingerprint gets one row per slice in which it has neighbours, and
    those neighbours are counted within that row.
    """
    tables = _BlockTables(fingerprints, radius, key_blocks, slice_rows)
    matched_df = tables.join(*tables.sides(), "left_semi").withColumnRenamed(
        "a", "fingerprint"
    )
    bucketed_df = tables.place(
        join_skewed(matched_df, tables.values.hint("merge"), ["fingerprint"])
    )
    hits_df = materialize(bucketed_df.withColumnRenamed("fingerprint", "a"))

    # Distance is symmetric: each neighbour of a fingerprint has a hit in that fingerprint's slice.
    # Grouping just the hits, with their slice columns swapped, avoids aggregating the full tables.
    join_keys = ["table", "key", "own_slice", "slice"]
    by_slice = hits_df.groupBy("table", "key", "slice", "own_slice")
    members = collect_list(struct(col("a").alias("b"), "copies"))
    slices_df = by_slice.agg(members).toDF(*join_keys, "members")

    neighbours = F.filter("members", lambda member: tables.finds(member["b"]))
    n_neighbours = aggregate(
        neighbours["copies"], lit(0).cast("long"), lambda acc, x: acc + x
    )
    counts_df = join_skewed(hits_df, slices_df.hint("merge"), join_keys).select(
        "a", n_neighbours
    )
    by_fingerprint = tables.values.union(counts_df).groupBy("fingerprint")
    totals_df = by_fingerprint.agg((F.sum("copies") - 1).alias("n_neighbours"))
    return join_skewed(
        fingerprints.drop("n_neighbours"), totals_df, ["fingerprint"], "left"
    )


class _BlockTables:
    """Block tables for joining each fingerprint ``a`` to every other ``b`` within the radius."""

    def __init__(
        self, fingerprints: DataFrame, radius: int, key_blocks: int, slice_rows: int
    ) -> None:
        if radius < 0 or key_blocks < 1 or radius + key_blocks > BITS:
            raise ValueError(
                f"the radius and at least one key block must fit in {BITS} bits"
            )
        self.radius = radius
        self.blocks = _build_block_masks(radius + key_blocks)
        self.masks = [
            sum(combination) for combination in combinations(self.blocks, key_blocks)
        ]

        non_null_df = fingerprints.select("fingerprint").dropna()
        counts_df = non_null_df.groupBy("fingerprint").agg(count("*").alias("copies"))
        self.values = materialize(
            counts_df.repartition(get_shuffle_partitions(counts_df))
        )
        table_ids = sequence(lit(0), lit(len(self.masks) - 1))
        self._entries = self.values.withColumn("table", explode(table_ids))
        by_bucket = self._entries.groupBy(
            "table", self.key("table", "fingerprint").alias("key")
        )
        sizes_df = by_bucket.agg(ceil(count("*") / slice_rows).alias("n_slices"))
        self._large_buckets = materialize(sizes_df.filter("n_slices > 1"))

    def key(self, table: str, value: str) -> Column:
        # Joining on a masked fingerprint is equivalent to joining on the prefix of a permuted copy.
        return col(value).bitwiseAND(_to_long_array(self.masks)[col(table)])

    def place(self, entries: DataFrame) -> DataFrame:
        """Add ``key``, ``n_slices`` and ``own_slice`` to each (``fingerprint``, ``table``) row."""
        keyed_df = entries.withColumn("key", self.key("table", "fingerprint"))
        sized_df = join_skewed(keyed_df, self._large_buckets, ["table", "key"], "left")
        n_slices = coalesce("n_slices", lit(1))
        salt = pmod(xxhash64("fingerprint"), n_slices)
        return sized_df.withColumns({"n_slices": n_slices, "own_slice": salt})

    def sides(self) -> tuple[DataFrame, DataFrame]:
        """Return the salted join sides: ``a`` in every slice of a bucket, ``b`` only in its own."""
        # Keeping the small integer columns adjacent improves shuffle compression.
        bucketed_df = self.place(self._entries).select(
            "fingerprint", "table", "n_slices", "own_slice"
        )
        slice_ids = sequence(lit(0), col("n_slices") - 1)
        left = bucketed_df.select("fingerprint", "table", explode(slice_ids)).toDF(
            "a", "table", "slice"
        )
        right = bucketed_df.select("fingerprint", "table", "own_slice")
        return left, right.toDF("b", "b_table", "b_slice")

    def join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        same_key = self.key("table", "a") == self.key("b_table", "b")
        same_slice = same_key & expr("table = b_table AND slice = b_slice")
        # Force a sort-merge join: Spark estimates size before the explode and would broadcast.
        return left.join(right.hint("merge"), same_slice & self.finds(col("b")), how)

    def finds(self, other: Column) -> Column:
        """Check that ``other`` is a distinct neighbour of ``a`` that first matches in ``table``."""
        diff_bits = col("a").bitwiseXOR(other)
        is_neighbour = (bit_count(diff_bits) <= self.radius) & (diff_bits != 0)
        return is_neighbour & _is_first_matching_table(
            diff_bits, col("table"), self.blocks, self.masks
        )


def _is_first_matching_table(
    diff_bits: Column, table: Column, blocks: list[int], masks: list[int]
) -> Column:
    """Check that no earlier table matches a pair, i.e. it differs in every block this key skips.

    Adding all ones to a block's lower bits carries into its top bit if any of them is set, so one
    addition tests all blocks. No key skips the last block, so the addition cannot overflow.
    """
    top_bits = [1 << (block.bit_length() - 1) for block in blocks[:-1]]
    lower_mask = sum(blocks[:-1]) - sum(top_bits)
    carry_bits = (diff_bits.bitwiseAND(lower_mask) + lower_mask).bitwiseOR(diff_bits)
    skipped_mask = _to_long_array(
        [sum(bit for bit in top_bits if bit < mask) & ~mask for mask in masks]
    )[table]
    return carry_bits.bitwiseAND(skipped_mask) == skipped_mask


def _build_block_masks(n_blocks: int) -> list[int]:
    """Return the bitmask of each block, least significant first."""
    bounds = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    return [(1 << high) - (1 << low) for low, high in pairwise(bounds)]


def _to_long_array(patterns: list[int]) -> Column:
    """Convert bit patterns to an array literal of signed longs."""
    return lit([bits - (bits >> (BITS - 1) << BITS) for bits in patterns]).cast(
        "array<long>"
    )
