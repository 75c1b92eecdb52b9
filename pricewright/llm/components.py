"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Each node's minimum neighbour is computed with partial aggregation, so no task has to collect all
edges of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.tasks import materialise
from pricewright.operators.common.joins import LookupTable
from pricewright.sources.scratch import ScratchTable


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every non-root node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.select("node", F.lit(1).alias("points")).union(
        edges.select("root", F.lit(0))
    )
    violates_star = (F.max("points") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )


def _star_step(edges: DataFrame, is_large_star: bool) -> ScratchTable:
    """Link each node's larger (large-star) or smaller neighbours to its neighbourhood minimum."""
    neighbours = edges.select(
        F.col("node").alias("centre"), F.col("root").alias("node")
    )
    if is_large_star:
        neighbours = neighbours.union(edges.select("root", "node"))
    min_nodes = materialise(
        neighbours.groupBy("centre").agg(F.least(F.min("node"), "centre").alias("root"))
    )
    to_relink = (
        neighbours.filter(F.col("node") > F.col("centre"))
        if is_large_star
        else neighbours
    )
    relinked = (
        LookupTable(min_nodes.rows, "centre")
        .attach(to_relink, ["node"])
        .select("node", "root")
    )
    if not is_large_star:
        relinked = relinked.union(min_nodes.rows)
    next_edges = materialise(relinked.filter(F.col("node") != F.col("root")).distinct())
    min_nodes.discard()
    return next_edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to ``root``, the smallest node in its component.

    Root nodes have no output row. The iteration count is logarithmic in the longest path length.
    """
    src, dst = map(F.col, edges.columns)
    oriented_cols = [
        F.greatest(src, dst).alias("node"),
        F.least(src, dst).alias("root"),
    ]
    current = materialise(edges.filter(src != dst).select(oriented_cols).distinct())
    is_large_star = True
    while not _is_star_forest(current.rows):
        next_edges = _star_step(current.rows, is_large_star)
        current.discard()
        current = next_edges
        is_large_star = not is_large_star
    return current.rows
