"""Weighted PageRank of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import Workspace, materialize

CHECKPOINT_INTERVAL = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return each ``node`` with its ``rank``, normalized so that the ranks sum to 1.

    ``edges`` contains every edge in both directions, as ``src``, ``dst`` and ``weight``. Iteration
    stops when no rank's relative change exceeds ``tolerance``.

    In an undirected graph the iteration's eigenvalues are real and at most ``damping`` in
    magnitude, so Chebyshev acceleration (Golub and Varga, 1961) applies. At the default damping it
    improves the convergence factor from 0.85 to 0.56, still with one join and one aggregation per
    iteration.
    """
    strengths = edges.groupBy("src").agg(F.sum("weight").alias("strength"))
    share = col("weight") / col("strength")
    transitions = skew_join(edges, strengths, "src").select(
        "src", "dst", share.alias("share")
    )
    # Self-loops with a null share carry node state forward, so each iteration reads the ranks once.
    self_loops = strengths.select("src", col("src").alias("dst"))
    links = materialize(transitions.unionByName(self_loops, allowMissingColumns=True))

    # Ranks are scaled to a mean of 1, which makes each iteration independent of the node count.
    nodes = links.filter("share IS NULL")
    ranks = nodes.selectExpr("src", "1D AS rank", "1D AS previous", "1D AS momentum")
    workspace = Workspace(edges.sparkSession)
    while True:
        for _ in range(CHECKPOINT_INTERVAL):
            ranks = _run_iteration(links, ranks, damping)
        ranks = workspace.advance(ranks)
        if ranks.filter(F.abs(1 - col("previous") / col("rank")) > tolerance).isEmpty():
            total = ranks.agg(F.sum("rank")).scalar()
            return ranks.select(
                col("src").alias("node"), (col("rank") / total).alias("rank")
            )


def _run_iteration(links: DataFrame, ranks: DataFrame, damping: float) -> DataFrame:
    """Run one accelerated iteration. Momentum is a column so all iterations compile identically."""
    state_aggs = [
        f"max({name}) FILTER (WHERE share IS NULL) AS {name}"
        for name in ranks.columns[1:]
    ]
    incoming = skew_join(links, ranks, "src").groupBy("dst")
    return incoming.agg(
        *map(expr, ["sum(rank * share) AS received", *state_aggs])
    ).selectExpr(
        "dst AS src",
        f"previous + momentum * ({1 - damping}D + {damping}D * received - previous) AS rank",
        "rank AS previous",
        f"1 / (1 - {damping**2 / 4}D * if(momentum = 1, 2, momentum)) AS momentum",
    )
