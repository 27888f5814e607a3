"""Graph algorithms implemented as joins and aggregations.

The neighbours of a high-degree node are never collected into a single task.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.operators.rows import null_safe_join
from tickmart.sources.scratch import stage, staged, staging

_ITERATIONS_PER_STAGE = 4


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on an undirected graph, returning ``node``, ``degree`` and ``score``.

    ``edges`` holds every edge once in each direction as ``node``, ``neighbour`` and ``copies``.
    Nodes with the same neighbours always have the same score, so one node may represent
    ``copies`` equivalent nodes; its degree and score are reported per copy.
    """
    edges = stage(edges)
    endpoints = edges.selectExpr(
        "stack(2, neighbour, copies, 0L, node, 0L, copies) AS (node, met, own)"
    )
    nodes = stage(
        endpoints.groupBy("node").agg(
            F.sum("met").alias("degree"), F.max("own").alias("own")
        )
    )
    node_count = nodes.agg(F.sum("own")).first()[0] or 1
    edge_weights = stage(
        edges.join(nodes, "node").selectExpr(
            "node", "neighbour", "copies / degree AS share"
        )
    )
    updated_score = (1 - damping) / node_count + damping * F.expr("sum(share * score)")
    scores = nodes.select("node", F.lit(1 / node_count).alias("score"))
    for iteration in range(1, iterations + 1):
        scores = (
            null_safe_join(edge_weights, scores, ["node"], "inner")
            .groupBy(F.col("neighbour").alias("node"))
            .agg(updated_score.alias("score"))
        )
        if iteration % _ITERATIONS_PER_STAGE == 0:
            scores = stage(scores)
    return nodes.select("node", "degree").join(scores, "node")


def connected_components(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame] = stage
) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the columns ``a`` and ``b``. Large-star and small-star steps alternate until each
    component is a star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    The edge count never grows, and a chain of length n converges in about log(n) steps.
    ``materialize`` stores the result; intermediate results are cleaned up.
    """
    with staging() as stage_temp:
        current_edges = stage_temp(_canonicalize_edges(edges))
        while not _is_star_forest(current_edges):
            with staged(_large_star(current_edges)) as large_star_edges:
                current_edges = stage_temp(_small_star(large_star_edges))
        return materialize(current_edges.selectExpr("node", "neighbour AS root"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS neighbour"
    )
    return canonical_edges.distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.selectExpr("neighbour AS node", "node AS greater")
    with_min_neighbour = null_safe_join(
        reversed_edges, _min_neighbours(edges), ["node"]
    )
    return with_min_neighbour.selectExpr(
        "greater AS node", "coalesce(lowest, node) AS neighbour"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    with_min_neighbour = null_safe_join(edges, _min_neighbours(edges), ["node"])
    return with_min_neighbour.selectExpr(
        "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node is a leaf (one outgoing edge only) or a root (incoming edges only)."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, neighbour, 0, 1) AS (node, points, is_target)"
    )
    connection_counts = endpoints.groupBy("node").agg(
        F.expr("sum(points) + max(is_target) AS ties")
    )
    return connection_counts.filter("ties > 1").isEmpty()
