"""Product recommendations using item-based collaborative filtering.

Each seed product has a ranked list of other products, scored by the share of its buyers who also
purchased them at any time. A popularity list ranks all products by buyer count. A customer's score
for a product is its maximum score across the lists of their purchases and the popularity list.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.joins import anti_join, skew_join
from tillhouse.operators.ranking import add_global_running_totals
from tillhouse.operators.rows import keep_latest, drop_missing_keys
from tillhouse.operators.sizing import estimate_task_count
from tillhouse.sources.scratch import materialize

# Two products are related if at least this many customers bought both.
MIN_COMMON_BUYERS = 3
# Customers with more products than this are downweighted in inverse proportion, with weights
# rounded up to a hundredth. Otherwise a few resellers would make all their products look related.
ORDINARY_PRODUCTS = 100
# Added to a product's buyer count so that small samples do not produce high scores.
SHRINKAGE = 10
# Long lists are read in chunks of this many rows to balance the load; results are unaffected.
PIECE_ROWS = 1000
# Sentinel seed for the popularity list; never a valid product ID.
POPULARITY_SEED = ""


def recommend(
    valid_lines: DataFrame,
    cutoff: date,
    count: int = 10,
    min_common_buyers: int = MIN_COMMON_BUYERS,
) -> DataFrame:
    """Return the top ``count`` products that each customer had not purchased before the cutoff.

    The exact top-k is found without scoring every product (Fagin, Lotem and Naor, 2001). The first
    pass reads only the head of each list. A tail is scanned only if its next entry could still
    reach a customer's top-k, and then far enough to skip everything they have already purchased.
    """
    history = drop_missing_keys(valid_lines, "customer_id", "product_id")
    history = history.filter(col("order_date") < cutoff)
    purchases = materialize(history.select("customer_id", "product_id").distinct())
    purchase_counts = purchases.groupBy("customer_id").agg(F.count("*").alias("owned"))
    scores = _score_related_products(purchases, min_common_buyers).unionByName(
        _score_popular_products(purchases)
    )
    entries = materialize(
        add_global_running_totals(scores, ["seed", desc("score"), "product_id"])
    )
    bound_exprs = F.min("position").alias("first"), F.max("position").alias("last")
    list_bounds = materialize(entries.groupBy("seed").agg(*bound_exprs))
    seeds = purchases.toDF("customer_id", "seed").union(
        purchase_counts.select("customer_id", lit(POPULARITY_SEED))
    )

    def get_candidates(ranges: DataFrame) -> DataFrame:
        positions = ranges.withColumn("position", explode(sequence("first", "last")))
        candidates = skew_join(
            positions.select("customer_id", "position"), entries, "position"
        )
        return anti_join(
            candidates.select("customer_id", "product_id", "score"), purchases
        )

    heads = skew_join(entries, list_bounds, "seed").filter(
        col("position") < col("first") + count
    )
    initial_top_k = materialize(
        _get_initial_recommendations(
            seeds, heads, count, estimate_task_count(purchases.count())
        )
    )

    tails = list_bounds.withColumn("first", col("first") + count).join(
        entries.selectExpr("seed", "position AS first", "score AS next_score"),
        ["seed", "first"],
    )
    candidate_ranges = _prune_candidate_tails(
        skew_join(seeds, tails, "seed"), initial_top_k, purchase_counts, count
    )
    top_k = _select_top_k(
        initial_top_k.unionByName(get_candidates(candidate_ranges)), count
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), desc("product_id")
    )
    position = row_number().over(rank_window).alias("list_position")
    return top_k.select("customer_id", position, "product_id", "score")


def _score_related_products(purchases: DataFrame, min_common_buyers: int) -> DataFrame:
    """Score related products by the share of each ``seed`` product's buyers who purchased them."""
    weight_pct = f"least(100, ceil(100 * {ORDINARY_PRODUCTS} / size))"
    basket_items = purchases.toDF("basket", "item")
    pairs = find_frequent_pairs(
        basket_items, 100 * min_common_buyers, weight=weight_pct
    )
    symmetric_pairs_expr = (
        "stack(2, item_a, item_b, item_b, item_a) AS (seed, product_id)"
    )
    buyer_counts = purchases.groupBy(col("product_id").alias("seed")).count()
    score = col("baskets") / 100 / (col("count") + SHRINKAGE)
    related = skew_join(
        pairs.selectExpr(symmetric_pairs_expr, "baskets"), buyer_counts, "seed"
    )
    return related.select("seed", "product_id", score.alias("score"))


def _score_popular_products(purchases: DataFrame) -> DataFrame:
    """Score each product by the share of all customers who purchased it."""
    share = col("count") / purchases.agg(count_distinct("customer_id")).scalar()
    buyer_counts = purchases.groupBy("product_id").count()
    return buyer_counts.select(
        lit(POPULARITY_SEED).alias("seed"), "product_id", share.alias("score")
    )


def _get_initial_recommendations(
    seeds: DataFrame, heads: DataFrame, count: int, num_partitions: int
) -> DataFrame:
    """Return each customer's top unpurchased products from the heads of their lists.

    Each head is shuffled by customer as a single array row. A customer's seeds are their purchases,
    so filtering those out and ranking the rest needs no further shuffle.
    """
    head_arrays = heads.groupBy("seed").agg(
        expr("collect_list(struct(product_id, score)) AS head")
    )
    purchase_marker = "array(struct(seed AS product_id, double(NULL) AS score))"
    candidates = (
        skew_join(seeds, head_arrays, "seed", how="left")
        .repartition(num_partitions, "customer_id")
        .selectExpr(
            "customer_id",
            f"inline(coalesce(head || {purchase_marker}, {purchase_marker}))",
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("bought"))
    )
    return _select_top_k(candidates.filter("NOT bought"), count)


def _select_top_k(candidates: DataFrame, count: int) -> DataFrame:
    scores = candidates.groupBy("customer_id", "product_id").agg(
        F.max("score").alias("score")
    )
    return keep_latest(scores, ["customer_id"], ["score", "product_id"], count)


def _prune_candidate_tails(
    tails: DataFrame, draft: DataFrame, purchase_counts: DataFrame, count: int
) -> DataFrame:
    """Return the chunked list ranges that could still improve each customer's initial top-k."""
    is_full = F.count("*") == count
    thresholds = draft.groupBy("customer_id").agg(
        when(is_full, F.min("score")).alias("bar")
    )
    return (
        skew_join(
            tails,
            purchase_counts.join(thresholds, "customer_id", "left"),
            "customer_id",
        )
        .filter("bar IS NULL OR next_score > bar")
        .withColumn("last", least("last", col("first") + col("owned") - 1))
        .withColumn("first", explode(sequence("first", "last", lit(PIECE_ROWS))))
        .withColumn("last", least("last", col("first") + PIECE_ROWS - 1))
        .repartition("customer_id", "first")
    )
