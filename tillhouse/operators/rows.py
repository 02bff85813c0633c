"""Row filtering, deduplication, unions and snapshot diffs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnull,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.operators.joins import split_by_prefilter
from tillhouse.operators.sizing import is_large


def drop_missing_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Drop rows in which any key column is null or empty."""
    return reduce(DataFrame.where, [col(key) != "" for key in keys], rows)


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count: int = 1
) -> DataFrame:
    """Keep the top ``count`` rows per key, sorted by ``order`` descending with nulls last.

    Spark also applies the ``row_number`` limit before the shuffle, so a hot key shuffles at most
    ``count`` rows per input partition.
    """
    order_by = ", ".join(f"{column} DESC" for column in order)
    row_number = expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return (
        rows.withColumn("_place", row_number)
        .filter(f"_place <= {count}")
        .drop("_place")
    )


def sift_latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like :func:`keep_latest`, optimized for mostly unique keys; ``rows`` should be materialized.

    For large inputs, only the key columns and the rows with possibly duplicate keys are shuffled.
    """
    if not is_large(rows):
        return keep_latest(rows, keys, order)
    possible_duplicates, unique_rows = split_by_prefilter(
        rows, rows.groupBy(*keys).count().filter("count > 1").drop("count")
    )
    return unique_rows.union(keep_latest(possible_duplicates, keys, order))


def mark_latest(
    rows: DataFrame, keys: Sequence[Column | str], order: Sequence[str], flag_col: str
) -> DataFrame:
    """Keep all rows, and flag the one per key that :func:`keep_latest` would keep.

    Rows are ranked within their input partition first, and only each partition's latest row is
    ranked globally, so a hot key's other rows stay distributed across tasks.
    """
    window = Window.partitionBy(*keys, "_heat").orderBy(*map(desc, order))
    is_latest = F.row_number().over(window) == 1
    return (
        rows.withColumn("_heat", spark_partition_id())
        .withColumn("_heat", when(~is_latest, col("_heat")))
        .withColumn(flag_col, isnull("_heat") & is_latest)
        .drop("_heat")
    )


def drop_consecutive_duplicates(
    rows: DataFrame, window: WindowSpec, *columns: str
) -> DataFrame:
    """Keep the first row of each run of equal values, using null-safe equality."""
    values = struct(*columns)
    flagged = rows.withColumn("_changed", ~values.eqNullSafe(lag(values).over(window)))
    return flagged.filter("_changed").drop("_changed")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name; all must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows removed (``sign`` -1) or added (+1) between two duplicate-free snapshots."""
    signed = before.withColumn("sign", lit(-1)).unionByName(
        after.withColumn("sign", lit(1))
    )
    return (
        signed.groupBy(before.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
