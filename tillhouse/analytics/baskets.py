"""Market basket analysis. A basket is the set of non-missing product ids in one valid order."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, size

from tillhouse.operators.communities import modularity_communities
from tillhouse.operators.cooccurrence import find_frequent_pairs, find_frequent_itemsets
from tillhouse.operators.joins import skew_join
from tillhouse.operators.pagerank import pagerank
from tillhouse.operators.rows import drop_missing_keys
from tillhouse.operators.sizing import small_tasks
from tillhouse.sources.scratch import materialize

MIN_PAIR_ORDERS = 3


def basket_pairs(
    valid_lines: DataFrame, min_orders: int = MIN_PAIR_ORDERS
) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` baskets, with confidence and lift."""
    basket_items = _get_basket_items(valid_lines)
    item_counts = basket_items.groupBy("item").count()
    pairs = find_frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    pairs = skew_join(pairs, item_counts.toDF("product_a", "orders_a"), "product_a")
    pairs = skew_join(pairs, item_counts.toDF("product_b", "orders_b"), "product_b")
    basket_count = basket_items.agg(count_distinct("basket")).scalar()
    confidence_a_to_b = col("pair_orders") / col("orders_a")
    metrics = {
        "confidence_a_to_b": confidence_a_to_b,
        "confidence_b_to_a": col("pair_orders") / col("orders_b"),
        "lift": confidence_a_to_b * basket_count / col("orders_b"),
    }
    with small_tasks(basket_items):
        return materialize(pairs.withColumns(metrics))


def find_frequent_bundles(
    valid_lines: DataFrame,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find itemsets of two or more products that meet both ``min_orders`` and ``min_support``."""
    basket_items = _get_basket_items(valid_lines)
    basket_count = basket_items.select("basket").distinct().count()
    return find_frequent_itemsets(
        basket_items, max(min_orders, math.ceil(basket_count * min_support))
    ).select(
        col("items").alias("bundle"),
        size("items").alias("bundle_size"),
        col("baskets").alias("bundle_orders"),
        (col("baskets") / basket_count).alias("support"),
    )


def product_centrality(
    valid_lines: DataFrame, min_orders: int = MIN_PAIR_ORDERS
) -> DataFrame:
    """Compute PageRank, degree and total edge weight for each product in the co-purchase graph."""
    edges = _build_copurchase_graph(valid_lines, min_orders)
    degrees = edges.groupBy(col("src").alias("product_id")).agg(
        count("*").alias("neighbours"), F.sum("weight").alias("edge_weight")
    )
    return degrees.join(pagerank(edges).toDF("product_id", "centrality"), "product_id")


def detect_product_communities(
    valid_lines: DataFrame, min_orders: int = MIN_PAIR_ORDERS
) -> DataFrame:
    """Detect communities in the co-purchase graph, each labelled with its smallest product id."""
    members = modularity_communities(_build_copurchase_graph(valid_lines, min_orders))
    communities = members.groupBy("community").agg(
        F.min("node").alias("community_id"), count("*").alias("community_size")
    )
    labelled_members = skew_join(members, communities, "community")
    return labelled_members.select(
        col("node").alias("product_id"), "community_id", "community_size"
    )


def _get_basket_items(valid_lines: DataFrame) -> DataFrame:
    product_lines = drop_missing_keys(valid_lines, "product_id")
    with small_tasks(product_lines):
        return materialize(
            product_lines.selectExpr(
                "order_id AS basket", "product_id AS item"
            ).distinct()
        )


def _build_copurchase_graph(valid_lines: DataFrame, min_orders: int) -> DataFrame:
    """Return frequent pairs as edges in both directions, weighted by basket count."""
    pairs = find_frequent_pairs(_get_basket_items(valid_lines), min_orders)
    edges_expr = "stack(2, item_a, item_b, item_b, item_a) AS (src, dst)"
    return materialize(pairs.selectExpr(edges_expr, "baskets AS weight"))
