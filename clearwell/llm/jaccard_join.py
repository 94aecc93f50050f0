"""Near-duplicate detection using the exact Jaccard similarity of word shingles.

1. Shuffle the shingles once to identify their posting lists. Shingles that occur in the same
   documents collapse into one weighted list, whose id is the sum of the hashes of its parts, one
   per block of documents. Each part is a single shuffle entry, so no list is ever collected in
   full, regardless of its length.
2. Prune documents with too few shared shingles, and deduplicate identical shingle sets. Index the
   rest in slices of bounded size, co-locating likely matches.
3. Route each document as a query to the slices where one of its short lists is also short for a
   member, and run DivideSkip to find the members that reach the required overlap. The first pass
   searches a few slices. The second searches the rest, but only for members of other groups.

Shingles and posting lists are identified by 64-bit hashes; there is no other approximation.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from clearwell.functions.arrays import (
    distinct,
    factorize,
    mix64,
    offsets,
    concat_ranges,
    find_run_starts,
    sum_by_group,
)
from clearwell.llm.divide_skip import (
    Record,
    SliceIndex,
    required_overlap,
    min_candidate_size,
)
from clearwell.llm.shards import (
    ScatterRecordType,
    Records,
    Rows,
    SingleShardRecordType,
    map_blocks,
    by_shard,
    hash_to_shard,
)
from clearwell.llm.words import hash_words, split_words
from clearwell.operators.graphs import connected_components
from clearwell.operators.joins import join_skewed, where_id_in
from clearwell.operators.rows import union_with_label
from clearwell.session import get_shuffle_partitions
from clearwell.storage.scratch import materialize, transient_shuffles

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Per-task sizes: bytes of text for shingle counting, and posting list entries for indexing.
SHARD_BYTES = 8 << 20
SLICE_ENTRIES = 1_000_000

# Fixed overhead per record, measured in posting list entries.
_RECORD_COST = 50
_MIN_TASKS_PER_CORE = 4

_I, _U = np.int64, np.uint64
# A *part* is the portion of a posting list within one block. Part ids are local to the block.
_BLOCK_RECORD = SingleShardRecordType(
    "block", doc_id=_I, size=_I, min_hash=_I, per_part=_I, members=_I
)
_SHINGLES_RECORD = ScatterRecordType(
    "shingles", shingle=_U, part=_I, length=_I, block=_I
)
_POSTING_LISTS_RECORD = ScatterRecordType(
    "lists", part=_I, list_id=_U, length=_I, weight=_I
)

_RECORDS_SCHEMA = (
    "doc_id long, size long, min_hash long, n_shared long, lists array<long>, weights array<long>, "
    "n_probed int, n_indexed int"
)


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    shard_bytes: int = SHARD_BYTES,
    slice_entries: int = SLICE_ENTRIES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's minimum id).

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingle set contains its
    distinct sequences of ``shingle_words`` words; a shorter document forms a single shingle. Two
    documents are linked if their Jaccard similarity is at least ``threshold``, and groups are the
    resulting connected components. Null or blank ``text`` never matches.

    Rows with the same integer ``doc_id`` form one node with all their edges. Rows with a null id
    cannot be identified in a group and are dropped. Other columns are ignored.
    """
    ratio = _validate_threshold(threshold, shingle_words)
    texts = _select_texts_with_id(documents)
    with transient_shuffles(documents.sparkSession):
        records = materialize(
            _build_posting_records(texts, ratio, shingle_words, shard_bytes)
        )
        candidates = records.filter(isnotnull("content"))
        canonical = materialize(_deduplicate_and_slice(candidates, slice_entries))
        search_records = materialize(_join_records(canonical, candidates))
        canonical_ids = canonical.select("content", col("doc_id").alias("a"))
        duplicates = join_skewed(
            candidates.select("content", "doc_id"), canonical_ids, ["content"]
        )
        edges = duplicates.filter("a != doc_id").select("a", "doc_id").toDF("a", "b")

        members = search_records.withColumn("component", col("doc_id"))
        initial_routes = materialize(_build_initial_routes(members))
        edges = materialize(
            edges.union(_search_slices(members, initial_routes, ratio, slice_entries))
        )
        groups = _label_components_by_min_id(edges)

        members = _with_component(search_records, groups)
        routes = materialize(
            _build_cross_component_routes(members).subtract(initial_routes)
        )
        if not routes.isEmpty():
            groups = _label_components_by_min_id(
                edges.union(_search_slices(members, routes, ratio, slice_entries))
            )
    labeled = _with_component(records.select("doc_id", "size"), groups)
    return labeled.toDF("doc_id", "n_shingles", "component_id")


def count_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    shard_bytes: int = SHARD_BYTES,
    slice_entries: int = SLICE_ENTRIES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``n_links`` (its near-duplicate count).

    Matching is the same as in ``find_near_duplicate_groups``, but every edge is counted, not just
    enough to connect a group. Identical sets are searched once and counted per row; runtime for
    distinct sets grows with the number of pairs. Rows with the same id are counted separately, and
    rows with a null id are dropped.
    """
    ratio = _validate_threshold(threshold, shingle_words)
    texts = _select_texts_with_id(documents)
    with transient_shuffles(documents.sparkSession):
        records = materialize(
            _build_posting_records(texts, ratio, shingle_words, shard_bytes)
        )
        # Different shingle sets may share a doc_id, so search on a surrogate key.
        rekeyed = records.withColumn("doc_id", monotonically_increasing_id())
        candidates = materialize(rekeyed.filter(isnotnull("content")))
        canonical = materialize(_deduplicate_and_slice(candidates, slice_entries))
        search_records = materialize(_join_records(canonical, candidates))
        members = search_records.withColumn("component", col("doc_id"))
        routes = materialize(_build_cross_component_routes(members))
        pairs = _search_slices(members, routes, ratio, slice_entries, SliceIndex.pairs)

        counts = search_records.join(candidates.groupBy("content").count(), "content")
        counts = materialize(
            counts.select("content", "doc_id", "size", "n_shared", "count")
        )
        symmetric = pairs.selectExpr("stack(2, a, b, b, a) AS (doc_id, other)")
        weighted = join_skewed(
            symmetric, counts.selectExpr("doc_id AS other", "count"), ["other"]
        )
        degrees = weighted.groupBy("doc_id").agg(F.sum("count").alias("n_others"))
        # Rows with the same id and content hash may still differ in their unshared shingles.
        union_size = 2 * col("size") - col("n_shared")
        is_similar = col("n_shared") * ratio.denominator >= union_size * ratio.numerator
        n_duplicates = when(is_similar, col("count") - 1).otherwise(0)
        n_links = (n_duplicates + coalesce("n_others", lit(0))).alias("n_links")
        totals = materialize(
            counts.join(degrees, "doc_id", "left").select("content", n_links)
        )
    joined = join_skewed(
        records.select("doc_id", "size", "content"), totals, ["content"], "left"
    )
    return joined.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(n_links, 0) AS n_links"
    )


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Keep the rows with each group's minimum ``doc_id`` or a null id, preserving all columns.

    Among rows with the same id and text, an arbitrary one is kept. Only rows with duplicate ids are
    compared in that step.
    """
    groups = find_near_duplicate_groups(documents, **options)
    canonical_ids = materialize(
        groups.filter("doc_id = component_id").groupBy("doc_id").count()
    )
    deduplicated = where_id_in(documents, canonical_ids.filter("count = 1"), "doc_id")
    duplicate_ids = canonical_ids.filter("count > 1")
    if not duplicate_ids.isEmpty():
        duplicates = where_id_in(documents, duplicate_ids, "doc_id")
        deduplicated = deduplicated.unionByName(
            duplicates.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.union(documents.filter(isnull("doc_id")))


def _validate_threshold(threshold: float, shingle_words: int) -> Fraction:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and shingles need a word"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _select_texts_with_id(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")


def _build_posting_records(
    texts: DataFrame, ratio: Fraction, width: int, shard_bytes: int
) -> DataFrame:
    """Return each document with the posting lists it shares with others, shortest first.

    A match of equal or smaller size must appear in one of the first ``n_probed`` lists, and a match
    of equal or larger size in one of the first ``n_indexed``. Identical sets have the same
    ``content`` hash. Documents that cannot have a match get empty lists and null content.
    """
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = _get_task_count(texts, n_bytes / shard_bytes)
    shingles = map_blocks(texts, n_shards, partial(_scatter_shingles, width, n_shards))
    lists = by_shard(shingles, n_shards, _assign_posting_list_ids, [_SHINGLES_RECORD])
    assemble = partial(_assemble_records, ratio)
    records = by_shard(
        lists,
        n_shards,
        assemble,
        [_BLOCK_RECORD, _POSTING_LISTS_RECORD],
        _RECORDS_SCHEMA,
    )
    unshared_key = when(col("n_shared") < col("size"), struct("doc_id", "size"))
    content_hash = unhex(sha2(to_json(struct("lists", unshared_key.alias("own"))), 256))
    return records.withColumn("content", when(col("n_probed") > 0, content_hash))


def _get_task_count(df: DataFrame, estimated_tasks: float) -> int:
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(_MIN_TASKS_PER_CORE * cores, ceil(estimated_tasks))


def _deduplicate_and_slice(records: DataFrame, slice_entries: int) -> DataFrame:
    """Return the minimum ``doc_id`` per ``content`` hash, with its ``cost`` and ``slice``.

    Slices are keyed on the minimum shingle hash because near duplicates usually share it.
    """
    cost = (size("lists") + _RECORD_COST).alias("cost")
    canonical = records.groupBy("content", "min_hash", cost).agg(
        F.min("doc_id").alias("doc_id")
    )
    n_slices = _get_task_count(
        records, 2 * (records.agg(F.sum(cost)).first()[0] or 0) / slice_entries
    )
    n_salts = F.ceil(F.sum("cost") / slice_entries).alias("cuts")
    joined = join_skewed(
        canonical, canonical.groupBy("min_hash").agg(n_salts), ["min_hash"]
    )
    salted_key = xxhash64("min_hash", pmod(xxhash64("doc_id"), col("cuts")))
    return joined.select(
        "content", "doc_id", "cost", pmod(salted_key, n_slices).alias("slice")
    )


def _join_records(canonical: DataFrame, records: DataFrame) -> DataFrame:
    """Join canonical documents to their lists and add the ``probed`` and ``indexed`` prefixes."""
    join_keys = ["content", "doc_id"]
    prefixes = {
        name: F.slice("lists", 1, col(f"n_{name}")) for name in ("probed", "indexed")
    }
    return (
        records.dropDuplicates(join_keys)
        .join(canonical, join_keys)
        .withColumns(prefixes)
    )


def _explode_prefixes(members: DataFrame, prefix_col: str) -> DataFrame:
    return members.select(
        "doc_id", "component", "slice", explode(prefix_col).alias("list_id")
    )


def _build_initial_routes(members: DataFrame) -> DataFrame:
    """Route each document to its own slice and to the first slice of each of its short lists."""
    min_slices = (
        _explode_prefixes(members, "indexed")
        .groupBy("list_id")
        .agg(F.min("slice").alias("slice"))
    )
    routes = join_skewed(
        _explode_prefixes(members, "probed").drop("slice"), min_slices, ["list_id"]
    )
    return (
        members.select("doc_id", "slice")
        .union(routes.select("doc_id", "slice"))
        .distinct()
    )


def _build_cross_component_routes(members: DataFrame) -> DataFrame:
    """Route each document to every slice where it shares a short list with another component.

    Lists and slices are joined per component, not per document, so a large group counts only once.
    """
    bounds = _explode_prefixes(members, "indexed").groupBy("list_id", "slice")
    bounds = bounds.agg(
        F.min("component").alias("low"), F.max("component").alias("high")
    )
    probes = _explode_prefixes(members, "probed").drop("slice")
    routes = join_skewed(
        probes.select("list_id", "component").distinct(), bounds, ["list_id"]
    )
    routes = routes.filter("component != low OR component != high")
    return (
        join_skewed(probes, routes, ["list_id", "component"])
        .select("doc_id", "slice")
        .distinct()
    )


def _search_slices(
    members: DataFrame,
    routes: DataFrame,
    ratio: Fraction,
    cost_per_salt: int,
    search_fn: Callable[
        [SliceIndex, Record], Iterator[tuple[int, int]]
    ] = SliceIndex.link,
) -> DataFrame:
    """Run ``search_fn`` on each routed query and return the edges ``a``, ``b``.

    Slices with many queries are salted on ``lane``, with their indexed records replicated per salt.
    """
    queries = routes.join(members.select("doc_id", "cost"), "doc_id")
    n_salts = queries.groupBy("slice").agg(
        F.ceil(F.sum("cost") / cost_per_salt).alias("n_lanes")
    )
    assignments = union_with_label(
        {True: routes, False: members.select("doc_id", "slice").distinct()}, "is_query"
    )
    query_salt = array(pmod(xxhash64("doc_id"), col("n_lanes")))
    salts = when(col("is_query"), query_salt).otherwise(
        expr("sequence(0, n_lanes - 1)")
    )
    assignments = join_skewed(assignments, n_salts, ["slice"]).withColumn(
        "lane", explode(salts)
    )

    def search_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "ascending"), ("doc_id", "ascending")])
        columns = (table[name].to_numpy().tolist() for name in Record._fields)
        rows = list(zip(table["is_query"].to_pylist(), map(Record, *columns)))
        index = SliceIndex([record for is_query, record in rows if not is_query], ratio)
        edges = [
            pair
            for is_query, record in rows
            if is_query
            for pair in search_fn(index, record)
        ]
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    records = assignments.join(members.select(*Record._fields), "doc_id")
    repartitioned = records.repartition(
        get_shuffle_partitions(members), "slice", "lane"
    )
    return repartitioned.groupBy("slice", "lane").applyInArrow(
        search_slice, "a long, b long"
    )


def _label_components_by_min_id(edges: DataFrame) -> DataFrame:
    nodes = connected_components(edges)
    min_ids = nodes.groupBy("component").agg(F.min("node").alias("least"))
    labeled = join_skewed(nodes, min_ids, ["component"])
    return materialize(labeled.select("node", "least").toDF("doc_id", "component"))


def _with_component(df: DataFrame, groups: DataFrame) -> DataFrame:
    joined = join_skewed(df, groups, ["doc_id"], "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle and the index of the text that contains it."""
    words = split_words(texts)
    # Zero-pad short texts to one full shingle.
    starts = offsets(np.maximum(words.per_text, width))
    padded = np.zeros(starts[-1] + width, _U)
    padded[concat_ranges(starts[:-1], words.per_text)] = hash_words(words.vocabulary)[
        words.codes
    ]
    hashes = padded[:-width]
    for pos in range(1, width):
        hashes = hashes * _U(0x9E3779B97F4A7C15) + padded[pos : pos - width]
    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    return hashes[concat_ranges(starts[:-1], counts)], np.repeat(
        np.arange(len(texts)), counts
    )


def _find_first_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence.

    Uses a sort because nearly all values are distinct, so a hash table would need far more memory.
    """
    order = np.argsort(hashes)
    starts = find_run_starts(hashes[order])
    first = np.empty_like(order)
    first[order] = np.repeat(
        np.minimum.reduceat(order, starts), np.diff(starts, append=len(order))
    )
    return first


def _build_local_postings(
    hashes: np.ndarray, row_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles in first-seen order, their row counts and their row indices."""
    postings = distinct(_find_first_occurrences(hashes) << 32 | row_idx)
    starts = find_run_starts(postings >> 32)
    lengths = np.diff(starts, append=len(postings))
    return hashes[postings[starts] >> 32], lengths, postings & 0xFFFFFFFF


def _scatter_shingles(
    width: int, n_shards: int, number: int, block: pa.RecordBatch
) -> Rows:
    """Send each distinct shingle in a block to its shard, with the id of its posting list part."""
    shingles, lengths, row_idx = _build_local_postings(
        *_hash_shingles(block["text"], width)
    )
    starts = offsets(lengths)[:-1]
    min_hash = np.full(len(block), np.iinfo(_I).max)
    np.minimum.at(min_hash, row_idx, np.repeat(shingles.view(_I), lengths))
    parts, part_ids = factorize(
        np.add.reduceat(mix64(np.arange(len(block)))[row_idx], starts)
    )
    yield _SHINGLES_RECORD.send(
        hash_to_shard(shingles, n_shards),
        shingle=shingles,
        part=part_ids,
        length=lengths,
        block=number,
    )
    representatives = np.empty(len(parts), _I)
    representatives[part_ids] = np.arange(len(part_ids))
    yield _BLOCK_RECORD.pack(
        number,
        doc_id=block["doc_id"],
        size=np.bincount(row_idx, minlength=len(block)),
        min_hash=min_hash,
        per_part=lengths[representatives],
        members=row_idx[
            concat_ranges(starts[representatives], lengths[representatives])
        ],
    )


def _is_repeated(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    ties = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order[ties]] = is_duplicate[order[ties + 1]] = True
    return is_duplicate


def _assign_posting_list_ids(_shard: int, sent: Records) -> Rows:
    """Send each block the id, length and weight of the multi-document lists its parts belong to."""
    shared = np.flatnonzero(_is_repeated(sent.shingle) | (sent.length > 1))
    shingles, shingle_idx = np.unique(sent.shingle[shared], return_inverse=True)
    lengths = sum_by_group(shingle_idx, sent.length[shared], len(shingles))
    block_ids = sent.block[shared]
    part_ids = sent.part[shared]
    part_hashes = mix64(mix64(block_ids) + part_ids.view(_U))
    list_ids = np.zeros(len(shingles), _U)
    np.add.at(list_ids, shingle_idx, part_hashes)
    part_list_keys = mix64(part_hashes) + list_ids[shingle_idx]
    _, first, weights = np.unique(part_list_keys, return_index=True, return_counts=True)
    yield _POSTING_LISTS_RECORD.send(
        block_ids[first],
        part=part_ids[first],
        list_id=list_ids[shingle_idx[first]],
        length=lengths[shingle_idx[first]],
        weight=weights,
    )


def _assemble_records(
    ratio: Fraction, _number: int, stored: list[Records], told: Records
) -> Rows:
    """Sum a block's list weights across shards and attach each posting list to its documents."""
    [block] = stored
    n_rows = len(block.doc_id)
    list_ids, first, inverse = np.unique(
        told.list_id, return_index=True, return_inverse=True
    )
    weights = sum_by_group(inverse, told.weight, len(list_ids))
    by_length = np.argsort(told.length[first], kind="stable")
    parts = told.part[first[by_length]]
    row_idx = block.members[
        concat_ranges(offsets(block.per_part)[parts], block.per_part[parts])
    ]
    list_idx = np.repeat(by_length, block.per_part[parts])

    n_shared = sum_by_group(row_idx, weights[list_idx], n_rows)
    min_size = min_candidate_size(block.size, ratio)
    order = np.argsort(row_idx, kind="stable")
    order = order[(n_shared >= min_size)[row_idx[order]]]
    row_idx = row_idx[order]
    list_idx = list_idx[order]
    bounds = offsets(np.bincount(row_idx, minlength=n_rows))
    prefix_sum = offsets(weights[list_idx])
    suffix_sum = prefix_sum[bounds[row_idx + 1]] - prefix_sum[:-1]
    same_size_overlap = required_overlap(block.size, block.size, ratio)
    yield pa.record_batch(
        {
            "doc_id": block.doc_id,
            "size": block.size,
            "min_hash": block.min_hash,
            "n_shared": n_shared,
            "lists": pa.ListArray.from_arrays(bounds, list_ids[list_idx].view(_I)),
            "weights": pa.ListArray.from_arrays(bounds, weights[list_idx]),
            "n_probed": sum_by_group(row_idx, suffix_sum >= min_size[row_idx], n_rows),
            "n_indexed": sum_by_group(
                row_idx, suffix_sum >= same_size_overlap[row_idx], n_rows
            ),
        }
    )
