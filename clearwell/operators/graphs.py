"""Connected components and shortest paths in undirected graphs with edge columns ``a`` and ``b``.

One Spark iteration per hop is too slow on long paths. Edges are instead partitioned into blocks of
bounded size, each task solves its block with vectorized operations on integer ids, and Spark
iterates only to propagate results across block boundaries. Node ids are strings or integers.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from clearwell.functions.arrays import offsets, concat_ranges, find_run_starts
from clearwell.operators.joins import join_skewed
from clearwell.operators.rows import union_with_label
from clearwell.session import get_shuffle_partitions
from clearwell.storage.scratch import materialize, release

# Approximate number of edges that one task holds in memory.
BLOCK_EDGES = 1_000_000

# Number of iterations after which the incremental updates are compacted into one table.
_PASSES_PER_COMPACTION = 8


def connected_components(
    edges: DataFrame, block_edges: int = BLOCK_EDGES, min_blocks: int = 1
) -> DataFrame:
    """Return the ``component`` of every ``node``. A component is identified by one of its nodes."""
    edges = materialize(edges.select("a", "b"))
    layout = _compute_node_layout(edges, block_edges, min_blocks)
    release(edges)
    return layout.drop("place")


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return each reachable ``node``, its ``distance`` and nearest ``source`` (smallest on ties).

    Both ``edges`` and the ``node`` rows of ``sources`` have an integer ``graph`` column identifying
    node-disjoint graphs. If each graph fits in a block, a single pass is enough.
    """
    blocks = materialize(edges.select(col("graph").alias("block"), "a", "b"))
    seeds = sources.select(
        col("graph").alias("block"),
        "node",
        lit(0).alias("distance"),
        col("node").alias("source"),
    )
    if blocks.groupBy("block").count().filter(col("count") > block_edges).isEmpty():
        block_seeds = seeds.join(
            _get_node_blocks(blocks), ["block", "node"], "left_semi"
        )
    else:
        graph_blocks = blocks
        blocks = _partition_edges_by_component(blocks.drop("block"), block_edges)
        release(graph_blocks)
        block_seeds = _resolve_boundary_distances(blocks, seeds.drop("block"))
    return _select_nearest_per_node(
        seeds.drop("block").union(_spread(blocks, block_seeds))
    )


def _compute_node_layout(
    edges: DataFrame, block_edges: int, min_blocks: int = 1, depth: int = 0
) -> DataFrame:
    """Return each ``node``, its ``component`` and a ``place`` sort key that clusters neighbours.

    Each block is contracted to one root per local component, and the smaller graph linking those
    roots is processed recursively. Roots are chosen by a hash salted with the recursion depth, so
    no assignment of node ids can prevent the graph from shrinking.
    """
    n_blocks = max(min_blocks, ceil(2 * edges.count() / block_edges))
    # Range partitioning co-locates a node's edges and splits high-degree nodes by neighbour.
    blocks = edges.union(edges.select("b", "a")).repartitionByRange(n_blocks, "a", "b")
    priorities = (
        xxhash64(lit(depth), endpoint).alias(f"lot_{endpoint}") for endpoint in "ab"
    )
    node_type = edges.schema["a"].dataType.simpleString()
    roots = blocks.select("*", *priorities).mapInArrow(
        _explore_block, f"node {node_type}, root {node_type}, rank long"
    )
    if n_blocks == 1:
        block_layout = roots.select("node", "root", array("rank"))
        return materialize(block_layout.toDF("node", "component", "place"))

    # A node that appears in multiple blocks has a root in each, so it connects those roots.
    roots = materialize(roots)
    min_root_aggs = (
        F.min("root").alias("parent"),
        min_by("rank", "root").alias("rank"),
    )
    parents = roots.groupBy("node").agg(*min_root_aggs)
    root_edges = roots.join(parents, "node").filter(col("root") != col("parent"))
    root_edges = materialize(
        root_edges.select("parent", "root").distinct().toDF("a", "b")
    )
    root_layout = _compute_node_layout(root_edges, block_edges, depth=depth + 1)
    joined = join_skewed(
        parents, root_layout.withColumnRenamed("node", "parent"), ["parent"], "left"
    )
    layout = materialize(
        joined.select(
            "node",
            coalesce("component", "parent").alias("component"),
            array_append(coalesce("place", array()), col("rank")).alias("place"),
        )
    )
    release(roots, root_edges, root_layout)
    return layout


def _partition_edges_by_component(edges: DataFrame, block_edges: int) -> DataFrame:
    """Assign each edge to a ``block``.

    Only components too large for one block are split. They are split by neighbourhood, so paths
    rarely cross block boundaries.
    """
    layout = _compute_node_layout(edges, block_edges)
    labelled_edges = materialize(
        join_skewed(edges, layout.withColumnRenamed("node", "a"), ["a"])
    )
    edges_with_counts = join_skewed(
        labelled_edges, labelled_edges.groupBy("component").count(), ["component"]
    )
    split_key = when(col("count") > block_edges, struct("place", "a", "b"))
    partitioned = edges_with_counts.repartitionByRange(
        ceil(edges.count() / block_edges), "component", split_key
    )
    blocks = materialize(
        partitioned.select(spark_partition_id().alias("block"), "a", "b")
    )
    release(layout, labelled_edges)
    return blocks


def _resolve_boundary_distances(blocks: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the final distances of source and boundary nodes, one row per node and block.

    Each iteration propagates distances only within blocks whose boundary distances improved, and
    writes only the improved rows.
    """
    node_blocks = materialize(_get_node_blocks(blocks))
    boundary_nodes = materialize(
        node_blocks.groupBy("node").count().filter(col("count") > 1).select("node")
    )
    frontier = distances = materialize(sources.distinct())
    materialized_dfs = [frontier]
    while not frontier.isEmpty():
        seeds = node_blocks.join(frontier, "node")
        active_blocks = blocks.join(
            seeds.select("block").distinct(), "block", "left_semi"
        )
        candidates = _spread(active_blocks, seeds).join(
            boundary_nodes, "node", "left_semi"
        )
        nearest = _select_nearest_per_node(
            union_with_label({False: distances, True: candidates}, "is_new"), "is_new"
        )
        frontier = materialize(nearest.filter("is_new").drop("is_new"))
        if len(materialized_dfs) == _PASSES_PER_COMPACTION:
            distances = materialize(_select_nearest_per_node(distances))
            release(*materialized_dfs)
            materialized_dfs = [distances]
        distances = distances.union(frontier)
        materialized_dfs.append(frontier)
    block_seeds = materialize(
        node_blocks.join(_select_nearest_per_node(distances), "node")
    )
    release(node_blocks, boundary_nodes, *materialized_dfs)
    return block_seeds


def _get_node_blocks(blocks: DataFrame) -> DataFrame:
    """Return each ``node`` paired with every ``block`` that contains one of its edges."""
    return blocks.select(explode(array("a", "b")).alias("node"), "block").distinct()


def _spread(blocks: DataFrame, seeds: DataFrame) -> DataFrame:
    node_type = blocks.schema["a"].dataType.simpleString()

    def group_by_block(df: DataFrame, key: str, *columns: str) -> GroupedData:
        # Alias the block column on each side, since Spark cannot cogroup on a shared column.
        keyed_df = df.select(col("block").alias(key), *columns)
        return keyed_df.repartition(get_shuffle_partitions(df), key).groupBy(key)

    edges = group_by_block(blocks, "edge_block", "a", "b")
    cogrouped = edges.cogroup(
        group_by_block(seeds, "seed_block", "node", "distance", "source")
    )
    return cogrouped.applyInArrow(
        _propagate_in_block, f"node {node_type}, distance int, source {node_type}"
    )


def _select_nearest_per_node(candidates: DataFrame, *tie_breakers: str) -> DataFrame:
    nearest = F.min(struct("distance", "source", *tie_breakers))
    return (
        candidates.groupBy("node").agg(nearest.alias("best")).select("node", "best.*")
    )


def _explore_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the nodes of a block with their local component roots and breadth-first ranks."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    node_ids, (a, b) = _factorize_nodes(edges["a"], edges["b"])
    priorities = np.empty(len(node_ids), np.int64)
    priorities[a], priorities[b] = edges["lot_a"].to_numpy(), edges["lot_b"].to_numpy()
    priority_order = np.argsort(priorities)
    priority_rank = np.argsort(priority_order)
    root = priority_order[
        _find_component_roots(len(node_ids), priority_rank[a], priority_rank[b])[
            priority_rank
        ]
    ]

    roots = np.flatnonzero(root == np.arange(len(node_ids)))
    distance, _ = _breadth_first_search(
        len(node_ids), a, b, roots, np.zeros_like(roots), roots
    )
    rank = np.argsort(np.lexsort((distance, root)))
    yield pa.record_batch({"node": node_ids, "root": node_ids.take(root), "rank": rank})


def _propagate_in_block(edges: pa.Table, seeds: pa.Table) -> pa.Table:
    seeds = seeds.sort_by("source")
    node_ids, (a, b, starts) = _factorize_nodes(edges["a"], edges["b"], seeds["node"])
    distance, nearest_seed = _breadth_first_search(
        len(node_ids),
        a,
        b,
        starts,
        seeds["distance"].to_numpy(),
        np.arange(len(starts)),
    )
    reachable = np.flatnonzero(distance >= 0)
    return pa.table(
        {
            "node": node_ids.take(reachable),
            "distance": distance[reachable],
            "source": seeds["source"].take(nearest_seed[reachable]),
        }
    )


def _factorize_nodes(*columns: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the distinct node ids and each column encoded as indices into them."""
    node_ids = pc.unique(
        pa.concat_arrays([column.combine_chunks() for column in columns])
    )
    return node_ids, [
        pc.index_in(column, node_ids).to_numpy().astype(np.int64) for column in columns
    ]


def _find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using union-find with path compression."""
    parent = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return parent


def _breadth_first_search(
    n_nodes: int,
    a: np.ndarray,
    b: np.ndarray,
    starts: np.ndarray,
    start_distances: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's distance (-1 if unreachable) and the lowest label of its nearest starts."""
    src = np.concatenate([a, b])
    dst = np.concatenate([b, a])
    degree = np.bincount(src, minlength=n_nodes)
    neighbour_offsets = offsets(degree)
    neighbours = dst[np.argsort(src)]
    order = np.argsort(start_distances)
    starts = starts[order]
    start_distances = start_distances[order]
    labels = labels[order]

    distance = np.full(n_nodes, -1, np.int32)
    nearest_label = np.zeros(n_nodes, np.int64)
    frontier = frontier_labels = np.empty(0, np.int64)
    level = n_started = 0
    while len(frontier) or n_started < len(starts):
        level = level + 1 if len(frontier) else start_distances[n_started]
        new_starts = slice(
            n_started, n_started := np.searchsorted(start_distances, level, "right")
        )
        frontier = np.append(frontier, starts[new_starts])
        frontier_labels = np.append(frontier_labels, labels[new_starts])
        selected = np.lexsort((frontier_labels, frontier))
        selected = selected[find_run_starts(frontier[selected])]
        selected = selected[distance[frontier[selected]] < 0]
        frontier = frontier[selected]
        frontier_labels = frontier_labels[selected]
        distance[frontier], nearest_label[frontier] = level, frontier_labels
        frontier_labels = np.repeat(frontier_labels, degree[frontier])
        frontier = neighbours[
            concat_ranges(neighbour_offsets[frontier], degree[frontier])
        ]
    return distance, nearest_label
