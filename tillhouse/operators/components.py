"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component`` root, the minimum node id. Roots get no row.

    ``edges`` has the columns ``src`` and ``dst``. Alternating large-star and small-star steps
    (Kiveris et al., 2014) converge in a number of iterations logarithmic in path length and never
    add edges. A high-degree node's minimum neighbour is aggregated map-side, before any shuffle.
    """
    workspace = Workspace(edges.sparkSession)
    oriented = workspace.keep(_orient_edges(edges, "src", "dst").distinct())
    while not _is_star_forest(oriented):
        oriented = workspace.advance(_small_star(_large_star(oriented)))
    return oriented.toDF("node", "component")


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient each edge from its ``high`` node to its ``low`` node and drop self-loops."""
    oriented = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    return oriented.filter("high != low")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if it has a smaller one."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, min_neighbours, "low", how="left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _find_min_neighbours(edges), "high")
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(node.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "side", "node").groupBy("node")
    node_status = endpoints.agg(
        (bool_or(col("side") == "high") & (count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
