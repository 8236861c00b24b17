"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of steps
grows with the logarithm of the longest path, and no step increases the number of edges. The neighbours
of a high-degree node only go through min aggregations and salted joins, and are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.skew import SaltPlan, salted_join
from fundlake.scratch import ScratchDir


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, root) for a two-column edge list, where root is the smallest node in the component.

    Roots and isolated nodes have no row. At most two iterations' edges are kept on disk at a time.
    """
    scratch = ScratchDir(edge_list.sparkSession)
    pairs = edge_list.toDF("one", "other").filter("one <> other")
    edges = scratch.save(
        pairs.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while not _is_star_forest(edges):
        prev_scratch = scratch
        scratch = ScratchDir(edge_list.sparkSession)
        with prev_scratch:
            edges = scratch.save(
                _small_star(_large_star(edges), SaltPlan(edges, ["node"]))
            )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = salted_join(edges, min_neighbours, ["root"], by="node", how="left")
    return joined.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(edges: DataFrame, salt_plan: SaltPlan) -> DataFrame:
    """Connect each node, and its other smaller neighbours, to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = salt_plan.join(edges, min_neighbours, by="root")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has one root and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, upward, downward)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("sum(upward) + max(downward) AS roles")
    )
    return degrees.filter("roles > 1").isEmpty()
