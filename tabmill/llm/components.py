"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation followed by a salted join, so nodes of any degree are supported. The
number of iterations grows only logarithmically with component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.operators.skew import LookupTable
from tabmill.storage import ScratchSpace


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, if smaller than the node."""
    lookup = LookupTable.of_stored(
        min_neighbours.selectExpr("node AS root", "lowest"), ["root"]
    )
    joined = lookup.attach(edges, keep_unmatched=True)
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = LookupTable.of_stored(min_neighbours, ["node"]).attach(edges)
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def connected_components(pairs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its component. Roots have no row.

    ``pairs`` must have two non-null columns of the same orderable type.
    """
    node_cols = pairs.columns
    directed = pairs.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    edges = scratch.store(directed.where("node != root").distinct())
    while True:
        neighbourhoods = _symmetrize_edges(edges).groupBy("node")
        node_stats = neighbourhoods.agg(
            F.min("neighbour").alias("lowest"), F.count("*").alias("n")
        )
        # At convergence, a non-root node's only neighbour is its root.
        unconverged = scratch.store(node_stats.where("lowest < node AND n > 1"))
        if unconverged.isEmpty():
            return edges
        large_star_edges = _large_star(edges, unconverged)
        min_neighbours = scratch.store(
            large_star_edges.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        previous_edges = edges
        edges = scratch.store(_small_star(large_star_edges, min_neighbours))
        scratch.discard(previous_edges, unconverged, min_neighbours)
