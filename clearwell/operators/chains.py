"""Parallel traversal of linked lists, such as the ``next`` links of paginated responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    array_union,
    col,
    collect_list,
    element_at,
    lit,
    posexplode,
    struct,
    transform,
    try_element_at,
)

from clearwell.functions.expressions import is_true
from clearwell.operators.joins import join_skewed
from clearwell.storage.scratch import materialize

# Maximum number of links to collect into a single row and traverse as an array.
MAX_SHORT_CHAIN_LENGTH = 512


def follow_links(
    links: DataFrame, starts: DataFrame, max_short_length: int = MAX_SHORT_CHAIN_LENGTH
) -> DataFrame:
    """Return the links reachable from each chain's start node, numbered in traversal order.

    ``links`` has one row per ``chain`` and ``node``, with the ``target`` it points to and any
    additional columns; ``starts`` has one ``start`` node per ``chain``. Traversal stops at a target
    that is null, missing from the chain or already visited. The result adds a 1-based ``step`` and
    ``target_exists``, which on the last step distinguishes a cycle from a dead end.

    Each short chain is traversed within a single row. Longer chains are never collected into a
    row; they take O(log n) joins, where n is the chain length.
    """
    links = materialize(links)
    long_chains = (
        links.groupBy("chain")
        .count()
        .filter(col("count") > max_short_length)
        .select("chain")
    )
    if long_chains.isEmpty():
        return _walk_in_rows(links, starts)
    long_chains = materialize(long_chains)
    short_paths = _walk_in_rows(
        join_skewed(links, long_chains, ["chain"], "left_anti"), starts
    )
    long_paths = _walk_by_doubling(
        join_skewed(links, long_chains, ["chain"], "left_semi"),
        starts.join(long_chains, "chain", "left_semi"),
    )
    return short_paths.unionByName(long_paths)


def _walk_in_rows(links: DataFrame, starts: DataFrame) -> DataFrame:
    link_columns = [name for name in links.columns if name != "chain"]
    links_by_chain = links.groupBy("chain").agg(
        collect_list(struct(*link_columns)).alias("links")
    )
    nodes = col("links.node")

    def find_position(node: Column) -> Column:
        """Return an array holding the node's position in the links, or empty if it has no link."""
        return F.filter(
            array(array_position(nodes, node).cast("int")), lambda pos: pos > 0
        )

    def extend_path(path: Column, _: Column) -> Column:
        last_link = try_element_at("links", try_element_at(path, lit(-1)))
        return array_union(path, find_position(last_link["target"]))

    def get_link(position: Column) -> Column:
        link = element_at("links", position)
        return link.withField(
            "target_exists", is_true(array_contains(nodes, link["target"]))
        )

    path = aggregate("links", find_position(col("start")), extend_path)
    steps = links_by_chain.join(starts, "chain").select(
        "chain", posexplode(transform(path, get_link))
    )
    return steps.select("chain", "col.*", (col("pos") + 1).cast("long").alias("step"))


def _walk_by_doubling(links: DataFrame, starts: DataFrame) -> DataFrame:
    """Traverse by pointer doubling: ``jumps`` points ``stride`` steps ahead, doubling each pass."""
    join_keys = ["chain", "node"]
    target_node = col("target").alias("node")
    first_steps = starts.select(
        "chain", col("start").alias("node"), lit(1).alias("step")
    )
    visited = materialize(first_steps.withColumn("step", col("step").cast("long")))
    jumps = materialize(
        links.filter(col("target").isNotNull()).select(*join_keys, "target")
    )
    n_visited, stride = visited.count(), 1
    while True:
        next_steps = visited.join(jumps, join_keys).select(
            "chain", target_node, col("step") + stride
        )
        visited = (
            visited.union(next_steps)
            .groupBy(*join_keys)
            .agg(F.min("step").alias("step"))
        )
        visited = materialize(visited)
        n_previous, n_visited = n_visited, visited.count()
        if n_visited == n_previous:
            break
        first_hops = jumps.select("chain", col("node").alias("origin"), target_node)
        doubled_jumps = join_skewed(first_hops, jumps, join_keys)
        jumps = materialize(
            doubled_jumps.select("chain", col("origin").alias("node"), "target")
        )
        stride *= 2

    targets = links.select(
        "chain", col("node").alias("target"), lit(True).alias("_found")
    )
    visited_links = links.join(visited, join_keys).join(
        targets, ["chain", "target"], "left"
    )
    return visited_links.withColumn("target_exists", is_true(col("_found"))).drop(
        "_found"
    )
