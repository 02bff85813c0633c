"""Community detection on an undirected graph using the Louvain method (Blondel et al., 2008).

``edges`` contains every edge in both directions, as ``src``, ``dst`` and an integer ``weight``.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, when, xxhash64

from tillhouse.operators.joins import skew_join
from tillhouse.operators.sizing import estimate_task_count
from tillhouse.sources.scratch import Workspace, materialize

# Fraction of nodes that move per sweep. If all moved at once, neighbours would oscillate.
MOVE_FRACTION = 0.6


def modularity_communities(edges: DataFrame) -> DataFrame:
    """Deterministically assign each ``node`` to a ``community``.

    Nodes move to the neighbouring community with the highest modularity gain, and communities are
    contracted into nodes. This repeats until no merge improves modularity. A final refinement over
    the original nodes ensures that no single move can improve the result.
    """
    total_weight = edges.agg(F.sum("weight")).first()[0]
    assignments = _init_singleton_communities(edges)
    contracted = edges
    if total_weight is None:
        return assignments
    while True:
        level_assignments, improved = _settle(
            contracted, _init_singleton_communities(contracted), total_weight
        )
        if not improved:
            return _settle(edges, assignments, total_weight)[0]
        assignments = _relabel(assignments, "community", level_assignments)
        contracted = materialize(_contract_graph(contracted, level_assignments))


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("src AS node", "src AS community").distinct()


def _settle(
    edges: DataFrame, assignments: DataFrame, total_weight: int
) -> tuple[DataFrame, bool]:
    """Run local moves to convergence; return the assignments and whether any node moved.

    Edges are partitioned once and cached on the executors; each sweep shuffles the nodes to them.
    """
    strengths = materialize(edges.groupBy("src").agg(F.sum("weight").alias("strength")))
    # A zero-weight self-loop makes each node's current community one of its candidates.
    self_loops = strengths.selectExpr("src", "src AS dst", "0 AS weight")
    adjacency = skew_join(
        edges.filter("src != dst").unionByName(self_loops),
        _hint_shuffle_join(strengths),
        "src",
    )
    num_partitions = estimate_task_count(edges.count())
    adjacency = (
        adjacency.repartition(num_partitions, "dst")
        .sortWithinPartitions("dst")
        .persist()
    )
    initial_nodes = strengths.join(
        _hint_shuffle_join(assignments).withColumnRenamed("node", "src"), "src"
    )
    try:
        return _run_local_moves(
            initial_nodes,
            lambda nodes: _evaluate_moves(
                adjacency, nodes, total_weight, num_partitions
            ),
        )
    finally:
        adjacency.unpersist()


def _run_local_moves(
    initial_nodes: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, bool]:
    """Return the community assignments at convergence and whether modularity improved.

    Simultaneous moves can cancel out, so a sweep that does not improve modularity is retried with
    half as many nodes. The best move is always included and is guaranteed to succeed on its own.
    """
    workspace = Workspace(initial_nodes.sparkSession)
    nodes = workspace.keep(evaluate(workspace.keep(initial_nodes)))
    initial_summary = summary = _summarize_moves(nodes)
    move_fraction = MOVE_FRACTION
    for sweep in count():
        workspace.release(nodes)
        if summary.best.gain == 0:
            return (
                nodes.selectExpr("src AS node", "community"),
                summary.fit > initial_summary.fit,
            )
        uniform_hash = xxhash64("src", lit(sweep)) / 2.0**64 + 0.5
        should_move = (uniform_hash < move_fraction) | (col("src") == summary.best.src)
        community = (
            when(should_move, col("wanted"))
            .otherwise(col("community"))
            .alias("community")
        )
        trial_nodes = workspace.keep(
            evaluate(nodes.select("src", "strength", community))
        )
        if (trial_summary := _summarize_moves(trial_nodes)).fit > summary.fit:
            nodes = trial_nodes
            summary = trial_summary
            move_fraction = MOVE_FRACTION
        else:
            move_fraction /= 2


def _evaluate_moves(
    adjacency: DataFrame, nodes: DataFrame, total_weight: int, num_partitions: int
) -> DataFrame:
    """Compute each node's current score (``fit``), best community (``wanted``) and move ``gain``.

    Scores are integers that sum to modularity times ``total_weight`` squared, up to a constant.
    """
    community_strengths = nodes.groupBy("community").agg(
        F.sum("strength").alias("mass")
    )
    enriched_nodes = skew_join(
        nodes, _hint_shuffle_join(community_strengths), "community"
    )
    candidates = enriched_nodes.selectExpr("src AS dst", "community AS option", "mass")
    strength_without_node = "CAST(mass - if(own, strength, 0) AS decimal(19,0))"
    return (
        adjacency.join(
            _hint_shuffle_join(candidates.repartition(num_partitions, "dst")), "dst"
        )
        .selectExpr("* EXCEPT (dst)", "src = dst AS own")
        .repartition(num_partitions, "src")
        .groupBy("src", "strength", "option", "mass")
        .agg(
            F.sum("weight").cast("decimal(19,0)").alias("weight"),
            bool_or("own").alias("own"),
        )
        .withColumn(
            "fit", expr(f"weight * {total_weight} - strength * {strength_without_node}")
        )
        .groupBy("src", "strength")
        .agg(
            expr("max(option) FILTER (WHERE own) AS community"),
            expr("max(fit) FILTER (WHERE own) AS fit"),
            expr("max(struct(fit, own, option)) AS best"),
        )
        .selectExpr(
            "* EXCEPT (best)", "best.option AS wanted", "best.fit - fit AS gain"
        )
    )


def _hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since a broadcast would go through the driver on every iteration."""
    return df.hint("merge")


def _summarize_moves(nodes: DataFrame) -> Row:
    return nodes.selectExpr("sum(fit) AS fit", "max(struct(gain, src)) AS best").first()


def _contract_graph(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    relabelled = _relabel(_relabel(edges, "src", assignments), "dst", assignments)
    return relabelled.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _relabel(df: DataFrame, column: str, assignments: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their community ids."""
    joined = skew_join(
        df, _hint_shuffle_join(assignments).toDF(column, "moved_to"), column
    )
    return joined.drop(column).withColumnRenamed("moved_to", column)
