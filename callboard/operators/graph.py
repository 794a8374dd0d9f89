"""Root resolution and connected components in a logarithmic number of iterations.

Nodes are ``bigint`` IDs. Each iteration is materialized to shared storage, which truncates lineage
and limits recomputation after an executor loss to one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.operators.joins import join_on
from callboard.operators.rows import union_by_name
from callboard.sources.storage import materialize_as_table

# Pointer jumps within an iteration share a lookup table, so they are cheaper than separate iterations.
_JUMPS_PER_PASS = 3


def resolve_roots(parents: DataFrame) -> DataFrame:
    """Find each node's root by following ``(node, parent)`` links, given one link per node.

    Adds ``root`` and ``hops``; both are null if the chain leads into a cycle. Uses pointer jumping:
    each node advances to its current ancestor's ancestor, so every iteration multiplies the distance
    covered. Node depths are contiguous, so once an iteration resolves no new nodes, the remaining
    ones can never reach a root.
    """
    initial_paths = parents.selectExpr(
        "node", "parent", "parent AS reached", "1L AS hops", "false AS done"
    )
    paths = materialize_as_table(initial_paths)
    pending_count = None
    while True:
        lookup = paths.selectExpr(
            "node AS reached", "struct(reached, hops, done) AS ahead"
        )
        advanced = paths.where("NOT done")
        for _ in range(_JUMPS_PER_PASS):
            advanced = _pointer_jump(advanced, lookup)
        paths = materialize_as_table(
            union_by_name([paths.where("done"), advanced]).hint("rebalance", "node")
        )
        prev_pending_count = pending_count
        pending_count = paths.where("NOT done").count()
        if pending_count in (0, prev_pending_count):
            return paths.selectExpr(
                "node",
                "parent",
                "if(done, reached, NULL) AS root",
                "if(done, hops, NULL) AS hops",
            )


def _pointer_jump(paths: DataFrame, lookup: DataFrame) -> DataFrame:
    return join_on(paths, lookup, ["reached"], "left").selectExpr(
        "node",
        "parent",
        "coalesce(ahead.reached, reached) AS reached",
        "hops + coalesce(ahead.hops, 0) AS hops",
        "coalesce(ahead.done, true) AS done",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node ID in its component, given undirected ``(a, b)`` edges.

    Returns ``(node, component)`` for every node except the minimum of each component. Each iteration
    links a node to its smallest lower-ID neighbour and contracts the resulting trees to their roots,
    which at least halves a component's node count every two iterations.
    """
    edges = _canonicalize_edges(edges)
    labels = edges.selectExpr("a AS node", "b AS component").where("false")
    while not edges.isEmpty():
        parents = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots = resolve_roots(parents).select("node", "root")
        labels = union_by_name(
            [
                _relabel(labels, "component", roots),
                roots.withColumnRenamed("root", "component"),
            ]
        )
        edges = _canonicalize_edges(_relabel(_relabel(edges, "a", roots), "b", roots))
    return labels.select("node", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the higher to the lower node ID, and deduplicate them."""
    directed = edges.where("a != b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    return materialize_as_table(directed.distinct())


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their roots."""
    joined = join_on(df, roots.withColumnRenamed("node", column), [column], "left")
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")
