"""Exact mining of frequent item pairs and frequent itemsets from baskets.

``basket_items`` has exactly one row per ``basket`` and ``item``. Baskets are never collected into
arrays, and large baskets are split across tasks rather than dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.operators.joins import semi_join, anti_join, skew_join
from tillhouse.operators.rows import keep_latest, union_all
from tillhouse.operators.sizing import MAX_PARTITIONS, small_tasks
from tillhouse.sources.scratch import materialize

# Baskets with more items than this are split into tiles of roughly this size.
TILE_ITEMS = 64
# Target number of pairs generated and counted per task.
TASK_PAIRS = 1_000_000


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, *group_cols: str, weight: str = "1L"
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` whose support, ``baskets``, is at least ``min_support``.

    A large basket yields quadratically many pairs, nearly all infrequent. Following the prefix
    filter for overlap joins (Chaudhuri, Ganti and Kaushik, 2006), each item is withheld from its
    largest baskets while their total weight stays below ``min_support``. A frequent pair is still
    generated from its smallest common basket, and only these candidates are looked up in the
    withheld baskets. A candidate is pruned before the lookup if all the large baskets of one of
    its items could not make it frequent.

    ``weight`` is a SQL expression for each basket's positive integer weight and may reference its
    ``size``. Each group in ``group_cols`` is mined independently. ``basket_items`` is read several
    times, so it should be materialized. The result is materialized too.
    """
    with small_tasks(basket_items):
        return materialize(
            _find_frequent_pairs(basket_items, min_support, group_cols, weight)
        )


def _find_frequent_pairs(
    basket_items: DataFrame, min_support: int, group_cols: Sequence[str], weight: str
) -> DataFrame:
    basket_keys = [*group_cols, "basket"]
    item_keys = [*group_cols, "item"]
    pair_keys = [*group_cols, "item_a", "item_b"]
    weighted = _add_group_sizes(basket_items, basket_keys).withColumn(
        "weight", expr(weight)
    )
    is_large_basket = col("size") > TILE_ITEMS
    # Upper bound on the support that withheld baskets can add to any pair containing this item.
    slack = least(
        F.sum(when(is_large_basket, col("weight")).otherwise(0)), lit(min_support - 1)
    )
    supports = weighted.groupBy(item_keys).agg(
        F.sum("weight").alias("support"), slack.alias("slack")
    )
    frequent_items = supports.filter(col("support") >= min_support).drop("support")
    occurrences = materialize(skew_join(weighted, frequent_items, *item_keys))
    large_baskets = occurrences.filter(is_large_basket)
    largest_first = Window.partitionBy(item_keys).orderBy(desc("size"), desc("basket"))
    withheld = materialize(
        keep_latest(large_baskets, item_keys, ["size", "basket"], count=min_support - 1)
        .withColumn("so_far", F.sum("weight").over(largest_first))
        .filter(col("so_far") < min_support)
        .select(*basket_keys, "item", "weight")
    )

    def lookup_withheld_support(
        pairs: DataFrame, probe_from_a: str, lookup_df: DataFrame
    ) -> DataFrame:
        """Return the weight of each basket that is withheld for one item and contains the other."""
        probe_item = expr(f"if({probe_from_a}, item_a, item_b)")
        other_item = expr(f"if({probe_from_a}, item_b, item_a)")
        probes = skew_join(pairs.withColumn("item", probe_item), withheld, *item_keys)
        matches = semi_join(
            probes.withColumn("item", other_item),
            lookup_df.select(*basket_keys, "item"),
        )
        return matches.selectExpr(*pair_keys, "weight AS baskets")

    a_is_rarer = expr("slack_a <= slack_b AS a_is_rarer")
    small_baskets = occurrences.filter(~is_large_basket)
    remaining = anti_join(large_baskets, withheld)
    num_tasks = _estimate_pairing_tasks(small_baskets, remaining, basket_keys)
    with small_tasks(occurrences, at_least=num_tasks):
        candidates = materialize(
            _generate_pairs(small_baskets.union(remaining), basket_keys, num_tasks)
            .groupBy(*pair_keys, a_is_rarer, least("slack_a", "slack_b").alias("slack"))
            .agg(F.sum("weight").alias("baskets"))
            .filter(col("baskets") + col("slack") >= min_support)
        )
    support_from_rarer = lookup_withheld_support(
        candidates, "a_is_rarer", large_baskets
    )
    # An item with less slack is withheld from all its large baskets, so those are already counted.
    unresolved = candidates.filter(col("slack") == min_support - 1)
    support_from_other = lookup_withheld_support(
        unresolved, "NOT a_is_rarer", remaining
    )
    return (
        union_all(
            [
                candidates.select(*pair_keys, "baskets"),
                support_from_rarer,
                support_from_other,
            ]
        )
        .groupBy(pair_keys)
        .agg(F.sum("baskets").alias("baskets"))
        .filter(col("baskets") >= min_support)
    )


def find_frequent_itemsets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least ``min_support`` baskets.

    The result has the sorted ``items`` and their support, ``baskets``.

    Itemsets grow one item at a time, as in Eclat (Zaki, 2000): within the baskets containing a
    frequent prefix, the frequent pairs that extend it form the next level's itemsets. Each level
    generates pairs once; the baskets of a new itemset are then looked up by its rarer item.

    ``basket_items`` is read several times, so it should be materialized.
    """
    itemsets = []
    occurrences = basket_items.withColumn("prefix", F.slice(array("item"), 1, 0))
    while True:
        pairs = find_frequent_pairs(occurrences, min_support, "prefix")
        itemsets.append(
            pairs.selectExpr("prefix || array(item_a, item_b) AS items", "baskets")
        )
        extendable_prefixes = (
            pairs.groupBy("prefix", "item_a").count().filter("count > 1").drop("count")
        )
        if extendable_prefixes.isEmpty():
            return union_all(itemsets)
        occurrences = materialize(
            _find_pair_baskets(semi_join(pairs, extendable_prefixes), occurrences)
        )


def _find_pair_baskets(pairs: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each pair's baskets, with ``item_a`` appended to the prefix and ``item_b`` as item."""
    counts = occurrences.groupBy("prefix", "item").count()
    for side in "ab":
        side_counts = counts.toDF("prefix", f"item_{side}", f"count_{side}")
        pairs = skew_join(pairs, side_counts, "prefix", f"item_{side}")
    keyed_by_rarer = pairs.withColumn(
        "item", expr("if(count_a <= count_b, item_a, item_b)")
    )
    probes = skew_join(keyed_by_rarer, occurrences, "prefix", "item")
    probes = probes.withColumn("item", expr("if(item = item_a, item_b, item_a)"))
    matches = skew_join(
        probes, occurrences, "prefix", "basket", "item", how="left_semi"
    )
    return matches.selectExpr(
        "basket", "item_b AS item", "array_append(prefix, item_a) AS prefix"
    )


def _add_group_sizes(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each group's row count as ``size`` and drop single-row groups."""
    sizes = df.groupBy(*group_cols).agg(count("*").alias("size")).filter("size > 1")
    return skew_join(df, sizes, *group_cols)


def _estimate_pairing_tasks(
    small_baskets: DataFrame, large_baskets: DataFrame, group_cols: Sequence[str]
) -> int:
    """Estimate the task count from the number of pairs, which can far exceed the input rows."""
    large_pair_counts = (
        large_baskets.groupBy(*group_cols)
        .count()
        .selectExpr("count / 2 * (count - 1) AS pairs")
    )
    pair_counts = large_pair_counts.union(small_baskets.selectExpr("(size - 1) / 2"))
    num_tasks = int(pair_counts.agg(F.sum("pairs")).first()[0] or 0) // TASK_PAIRS + 1
    return max(
        min(num_tasks, MAX_PARTITIONS),
        small_baskets.sparkSession.sparkContext.defaultParallelism,
    )


def _generate_pairs(
    df: DataFrame, group_cols: Sequence[str], num_tasks: int
) -> DataFrame:
    """Generate each group's item pairs with a tiled self-join, one tile per join key and side."""
    num_tiles = ceil(col("size") / TILE_ITEMS)
    item_tile = pmod(xxhash64("item"), num_tiles)
    all_tiles = explode(sequence(lit(0), num_tiles - 1))
    left = df.select(*group_cols, "weight", "item", "slack", item_tile, all_tiles)
    left = left.toDF(*group_cols, "weight", "item_a", "slack_a", "tile_a", "tile_b")
    right = df.select(*group_cols, "item", "slack", item_tile, all_tiles)
    right = right.toDF(*group_cols, "item_b", "slack_b", "tile_b", "tile_a")
    join_keys = [*group_cols, "tile_a", "tile_b"]
    left, right = (side.repartition(num_tasks, *join_keys) for side in (left, right))
    # Force a sort-merge join: a broadcast would keep a basket's tiles in the task that read them.
    return left.join(right.hint("merge"), join_keys).filter("item_a < item_b")
