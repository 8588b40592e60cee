"""Distributed connected components for graphs of any size.

Edges point from a ``node`` to a lower ``target``. Any other columns identify the graph an edge belongs to.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.storage import CheckpointFn, checkpoint

FEW_EDGES = 100_000


def find_connected_components(
    edges: DataFrame, save: CheckpointFn = checkpoint
) -> DataFrame:
    """Return one edge from each non-root node to its component's root (the lowest node).

    This alternates the small-star and large-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The iteration count is logarithmic in the longest path. Join inputs are
    checkpoints or simple derivations of them, so adaptive execution can split a high-degree node's edges.
    """
    graph_keys = [name for name in edges.columns if name not in ("node", "target")]
    edges = save(edges.distinct())
    # The edge count never grows. If AQE would coalesce every shuffle anyway, use one partition and avoid shuffling.
    is_small = edges.count() <= FEW_EDGES

    def coalesce_if_small(df: DataFrame) -> DataFrame:
        return df.coalesce(1) if is_small else df

    while not _is_star_forest(edges := coalesce_if_small(edges), graph_keys):
        min_targets = coalesce_if_small(
            save(
                edges.groupBy(*graph_keys, "node").agg(F.min("target").alias("lowest"))
            )
        )
        # Small-star: point each node, and all its other targets, at its lowest target.
        small_star = edges.join(min_targets, [*graph_keys, "node"]).selectExpr(
            *graph_keys, "if(target = lowest, node, target) AS node", "lowest AS target"
        )
        # Large-star: redirect each edge to its target's own lowest target.
        large_star = small_star.join(
            min_targets.withColumnRenamed("node", "target"),
            [*graph_keys, "target"],
            "left",
        )
        edges = save(
            large_star.selectExpr(
                *graph_keys, "node", "coalesce(lowest, target) AS target"
            ).distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame, graph_keys: list[str]) -> bool:
    """Return whether every node has at most one target and no target has an outgoing edge."""
    endpoints = edges.selectExpr(
        *graph_keys, "stack(2, node, true, target, false) AS (node, leaves)"
    )
    degrees = endpoints.groupBy(*graph_keys, "node").agg(
        F.count("*").alias("edges"), F.bool_or("leaves").alias("leaves")
    )
    return degrees.filter("leaves AND edges > 1").count() == 0
