"""Traversals of a directed graph stored as an edge list with ``source`` and ``target`` columns.

Every function runs to completion, with no depth limit. A traversal takes several hops per Spark job
and materializes its results to the shared folder between jobs, which truncates the lineage and makes
executor loss cheap to recover from. Every join has a sort-merge hint: node names compress so well that
a graph of a few megabytes on disk, which Spark would broadcast, can exhaust the driver's memory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tiffin.functions.sqltext import quoted
from tiffin.operators.relational import aggregate, join_lookup, union_all
from tiffin.scratch import materialize

HOPS_PER_JOB = 6


def shortest_distances(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``start_nodes``, with its minimum hop count as ``distance``.

    Other columns of ``start_nodes`` identify independent searches, which run together. Start nodes have distance 0.
    """
    label_cols = [name for name in start_nodes.columns if name != "node"]
    distinct_edges = _deduplicate_edges(edges)
    origins = start_nodes.distinct().selectExpr("*", "0 AS distance")
    frontier, depth, visited_dfs = origins, 0, []
    while True:
        reached = _expand_frontier(frontier, distinct_edges, label_cols, "min")
        if visited_dfs:
            # Avoid an anti join: Spark would repeat it, and its sort of all visited nodes, for every hop.
            min_distances = aggregate(
                union_all([reached, *visited_dfs]),
                [*label_cols, "node"],
                distance="min(distance)",
            )
            reached = min_distances.filter(f"distance > {depth}")
        depth += HOPS_PER_JOB
        new_nodes, metrics = materialize(
            reached, "walk", frontier=f"count_if(distance = {depth})"
        )
        visited_dfs.append(new_nodes)
        if not metrics["frontier"]:
            return origins.unionByName(union_all(visited_dfs).filter("distance > 0"))
        frontier = new_nodes.filter(f"distance = {depth}")


def longest_distances(edges: DataFrame) -> DataFrame:
    """Return every ``node`` with the length of the longest path to it, or null if on or downstream of a cycle."""
    distinct_edges = _deduplicate_edges(edges)
    nodes = (
        edges.selectExpr("explode(array(source, target)) AS node").dropna().distinct()
    )
    frontier = nodes.selectExpr("node", "0 AS distance")
    depth = 0
    finalized_dfs = []
    while True:
        reached = _expand_frontier(frontier, distinct_edges, [], "max")
        depth += HOPS_PER_JOB
        reached, metrics = materialize(
            reached,
            "walk",
            frontier=f"count_if(distance = {depth})",
            just_settled=f"count_if(distance = {depth - 1})",
        )
        finalized_dfs.append(reached.filter(f"distance < {depth}"))
        frontier = reached.filter(f"distance = {depth}")
        # Once a hop finalizes no node, all remaining frontier nodes are on or downstream of a cycle.
        if not (metrics["frontier"] and metrics["just_settled"]):
            return union_all([*finalized_dfs, frontier.select("node")])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every ``node`` with its ``component``, which is identified by one of its members.

    Edges are treated as undirected and self-loops are ignored. Each iteration relabels every node to
    the one with the lowest hash among itself and its neighbours, so even a long chain contracts in a
    logarithmic number of iterations. This is a variant of Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020.
    """
    label_mappings = []
    while True:
        undirected_edges = edges.filter("source != target").selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        edges, metrics = materialize(undirected_edges.distinct(), "contraction")
        if label_mappings and not metrics["row_count"]:
            break
        endpoints = edges.selectExpr(
            "explode(array(source, target)) AS node",
            "least(struct(xxhash64(source), source AS name), struct(xxhash64(target), target AS name)) AS lower_end",
        )
        label_mappings.append(
            aggregate(endpoints, ["node"], component="min(lower_end).name")
        )
        for endpoint_col in ("source", "target"):
            edges = _relabel_nodes(edges, endpoint_col, label_mappings[-1])

    components = label_mappings.pop()
    for label_mapping in reversed(label_mappings):
        components = _relabel_nodes(label_mapping, "component", components)
    return components


def _relabel_nodes(df: DataFrame, node_col: str, label_mapping: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component label, leaving unmapped nodes unchanged."""
    lookup_df = label_mapping.selectExpr(f"node AS {node_col}", "component AS _merged")
    return join_lookup(df, lookup_df.hint("merge"), [node_col]).selectExpr(
        f"* EXCEPT ({node_col}, _merged)",
        f"coalesce(_merged, {node_col}) AS {node_col}",
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Materialize the distinct edges as ``node`` and ``next_node``, excluding self-loops."""
    non_loop_edges = edges.filter("source != target").selectExpr(
        "source AS node", "target AS next_node"
    )
    return materialize(non_loop_edges.distinct(), "moves").rows


def _expand_frontier(
    frontier: DataFrame, edges: DataFrame, label_cols: Sequence[str], best: str
) -> DataFrame:
    """Return the nodes within ``HOPS_PER_JOB`` hops of the frontier, with their ``best`` (min or max) distance.

    Each hop expands only the nodes reached by the previous hop, and reuses that hop's shuffle.
    """
    hops = [frontier.select(*map(quoted, label_cols), "node", "distance")]
    for _ in range(HOPS_PER_JOB):
        joined_df = join_lookup(hops[-1], edges.hint("merge"), ["node"], "inner")
        hops.append(
            joined_df.selectExpr(
                *map(quoted, label_cols),
                "next_node AS node",
                "distance + 1 AS distance",
            ).distinct()
        )
    return aggregate(
        union_all(hops), [*label_cols, "node"], distance=f"{best}(distance)"
    )
