"""Iterative graph algorithms on DataFrames.

Each iteration is checkpointed to the shared folder. This truncates the lineage, so losing an
executor only affects the current iteration. Checkpoints are released once the result is materialized.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carsift.functions.sql import exprs, listed, literal
from carsift.operators.joins import (
    get_broadcast_row_limit,
    join_lookup,
    anti_join_large_table,
)
from carsift.session import get_shuffle_partitions
from carsift.sources.folders import materialize, materialize_with_metrics, stored_step

_LEVELS_PER_CHECKPOINT = 12
_STEPS_PER_CHECKPOINT = 8


@stored_step
def shortest_depths(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a breadth-first search from the distinct ``node`` values of ``roots`` along (source, target) edges.

    Returns each reachable ``node`` with its ``depth`` and its ``parent``, the smallest
    predecessor in the previous level.
    """
    frontier = roots.selectExpr("node", "0 AS depth", "IF(false, node, NULL) AS parent")
    frontier, frontier_size = materialize_with_metrics(frontier, "level", "count(*)")
    levels, visited_count = [frontier], frontier_size
    with _cache_by_source(edges) as cached_edges:
        while frontier_size:
            if len(levels) > _LEVELS_PER_CHECKPOINT:
                levels = [materialize(reduce(DataFrame.union, levels), "levels")]
            successors = (
                cached_edges.join(
                    frontier.selectExpr("node AS source", "depth").hint("shuffle_hash"),
                    "source",
                )
                .groupBy(F.expr("target AS node"))
                .agg(*exprs("min(depth) + 1 AS depth", "min(source) AS parent"))
            )
            visited = reduce(DataFrame.union, levels).select("node")
            if visited_count <= get_broadcast_row_limit(roots.sparkSession):
                unvisited = successors.join(F.broadcast(visited), "node", "left_anti")
            else:
                unvisited = anti_join_large_table(
                    materialize(successors, "reached"), visited, ["node"]
                )
            frontier, frontier_size = materialize_with_metrics(
                unvisited, "level", "count(*)"
            )
            levels, visited_count = [*levels, frontier], visited_count + frontier_size
    return reduce(DataFrame.union, levels)


@stored_step
def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return each ``node`` with its ``in_links``, ``out_links`` and PageRank ``rank``, normalized to a mean of 1.

    ``edges`` must be distinct (source, target) pairs without self-loops. Each rank has a relative
    error of at most ``tolerance``. Dangling nodes distribute their rank uniformly, which only
    rescales the solution, so the final normalization accounts for them.
    """
    node_count = nodes.count()
    # Zero-weight self-loops preserve every node and its previous rank across iterations.
    with_self_loops = edges.selectExpr("source", "target", "1 AS link").union(
        nodes.selectExpr("node", "node", "0")
    )
    out_degree_expr = "sum(link) OVER (PARTITION BY source) AS out_links"
    # The error is bounded by the last iteration's delta times the mean length of the walks into a node.
    walk_length_bound = math.log(node_count + 1) / -math.log(damping) + 2 / (
        1 - damping
    )
    update_exprs = exprs(
        f"{literal(1 - damping)} + {literal(damping)} * sum(link * rank / greatest(out_links, 1)) AS rank",
        "sum((1 - link) * rank) AS last_rank",
        "sum(link) AS in_links",
        "sum((1 - link) * out_links) AS out_links",
    )
    ranks = nodes.selectExpr("node", "1D AS rank")
    max_delta = math.inf
    with _cache_by_source(with_self_loops, out_degree_expr) as cached_edges:
        while max_delta * walk_length_bound > tolerance:
            for _ in range(_STEPS_PER_CHECKPOINT):
                source_ranks = ranks.selectExpr("node AS source", "rank").hint(
                    "shuffle_hash"
                )
                ranks = (
                    cached_edges.join(source_ranks, "source")
                    .groupBy(F.expr("target AS node"))
                    .agg(*update_exprs)
                )
            ranks, max_delta, mean_rank = materialize_with_metrics(
                ranks,
                "ranks",
                "coalesce(max(abs(1 - last_rank / rank)), 0)",
                "coalesce(avg(rank), 1)",
            )
    return ranks.selectExpr(
        "node", "in_links", "out_links", f"rank / {literal(mean_rank)} AS rank"
    )


@stored_step
def follow_chains(pointers: DataFrame) -> DataFrame:
    """Resolve each ``node`` through its single ``target`` pointer to the first node with no pointer.

    Returns that final ``target`` and the number of ``hops``; both are null if the chain enters a cycle.
    Pointer jumping doubles the distance each iteration. If an iteration resolves no chain, only cycles remain.
    """
    chains = pointers.selectExpr("node", "target", "1L AS hops", "false AS ended")
    chains, chain_count = materialize_with_metrics(chains, "chains", "count(*)")
    can_broadcast = chain_count <= get_broadcast_row_limit(pointers.sparkSession)
    prev_unresolved = math.inf
    unresolved = chain_count
    while 0 < unresolved < prev_unresolved:
        successors = chains.selectExpr(
            "node AS target", "struct(target, hops, ended) AS onward"
        )
        extended = join_lookup(
            chains.filter("NOT ended"), successors, ["target"], "left", can_broadcast
        ).selectExpr(
            "node",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
        prev_unresolved = unresolved
        chains, unresolved = materialize_with_metrics(
            extended.union(chains.filter("ended")), "chains", "count_if(NOT ended)"
        )
    return chains.selectExpr(
        "node", "IF(ended, target, NULL) AS target", "IF(ended, hops, NULL) AS hops"
    )


@stored_step
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with a representative of its ``component`` and materialize the result.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020): each node merges into its first
    neighbour, itself included, under a random ordering. Each ordering shrinks the graph by a constant
    factor, so the iteration count is logarithmic in the longest chain. Each ordering is applied
    twice, which contracts a hub of any degree. The first is the natural ordering of the nodes.
    """
    broadcast_limit = get_broadcast_row_limit(edges.sparkSession)
    contractions = []
    while True:
        undirected = edges.filter("source <> target").selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        edges, edge_count = materialize_with_metrics(
            undirected.distinct(), "edges", "count(*)"
        )
        if not edge_count:
            break
        seed = len(contractions) // 2
        sort_keys = {
            endpoint: f"xxhash64({seed}, {endpoint})" if seed else "0"
            for endpoint in ("source", "target")
        }
        candidates = listed(
            f"struct({sort_key} AS lot, {endpoint} AS node)"
            for endpoint, sort_key in sort_keys.items()
        )
        labels = (
            edges.selectExpr(
                "explode(array(source, target)) AS node",
                f"least({candidates}) AS drawn",
            )
            .groupBy("node")
            .agg(F.expr("min(drawn).node AS component"))
        )
        labels, node_count = materialize_with_metrics(labels, "leaders", "count(*)")
        contractions.append((labels, node_count <= broadcast_limit))
        edges = _relabel(
            _relabel(edges, "source", *contractions[-1]), "target", *contractions[-1]
        )

    if not contractions:
        return edges.selectExpr("source AS node", "target AS component")
    components, can_broadcast = contractions.pop()
    for labels, can_broadcast_labels in reversed(contractions):
        components = materialize(
            _relabel(labels, "component", components, can_broadcast), "components"
        )
        can_broadcast = can_broadcast_labels
    return components


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, can_broadcast: bool
) -> DataFrame:
    lookup = labels.selectExpr(f"node AS {column}", "component AS label")
    joined = join_lookup(df, lookup, [column], "left", can_broadcast)
    return joined.withColumn(column, F.coalesce("label", column)).select(*df.columns)


@contextmanager
def _cache_by_source(edges: DataFrame, *derived: str) -> Iterator[DataFrame]:
    """Cache the edges partitioned by source, so each iteration shuffles only the node side of the join."""
    cached = (
        edges.repartition(get_shuffle_partitions(edges.sparkSession), "source")
        .selectExpr("*", *derived)
        .persist()
    )
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()
