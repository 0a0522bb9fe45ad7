"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so no node's adjacency list is ever collected, and the
number of steps is logarithmic in the component size.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least

from nightloom.folders import materialize
from nightloom.operators.keys import aggregate_by


def connected_components(edges: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Map each node to the minimum node in its component, given edges from a ``node`` to a smaller ``root``.

    The minimum node has no row. Each iteration is written under ``checkpoint_dir``, which must be new and shared.
    """
    for iteration in count():
        edges = materialize(edges.distinct(), f"{checkpoint_dir}/{iteration}")
        if _is_forest_of_stars(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _symmetrize_edges(edges)
    min_nodes = aggregate_by(
        neighbours, "centre", F.min(least("centre", "neighbour")).alias("root")
    )
    return (
        neighbours.filter("neighbour > centre")
        .join(min_nodes, "centre")
        .selectExpr("neighbour AS node", "root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_nodes = aggregate_by(edges, "node", F.min("root").alias("least"))
    return edges.join(min_nodes, "node").selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees.filter("least < centre AND degree > 1").count() == 0
