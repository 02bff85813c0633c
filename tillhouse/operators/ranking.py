"""Running totals, ranks and exact quantiles that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    lit,
    log2,
    row_number,
    signum,
    spark_partition_id,
    when,
)

from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.joins import skew_join
from tillhouse.operators.sizing import is_large
from tillhouse.sources.scratch import materialize

CHUNKS_PER_DOUBLING = 64


def add_running_totals(
    df: DataFrame,
    columns: Sequence[str],
    *,
    order: Sequence[Column | str],
    chunk: Column,
    by: Sequence[str] = (),
    as_long_as: Column | str = "true",
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<column>`` and ``total_<column>`` per group.

    ``chunk`` splits the rows into a bounded number of chunks and must be non-decreasing along
    ``order``. Chunks are summed independently; only their totals go to a single task to compute
    offsets. The grouping columns must not be null. ``as_long_as`` is a predicate that puts an upper
    bound on the running totals; chunks that start beyond it are pruned before sorting.
    """
    chunked = df.withColumn("_chunk", chunk)
    chunk_window = Window.partitionBy(*by).orderBy("_chunk")
    preceding_chunks = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    all_chunks = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        chunked.groupBy(*by, "_chunk")
        .agg(*[F.sum(name).alias(name) for name in columns])
        .select(
            *by,
            "_chunk",
            *[
                zero_if_null(F.sum(name).over(preceding_chunks)).alias(
                    f"running_{name}"
                )
                for name in columns
            ],
            *[F.sum(name).over(all_chunks).alias(f"total_{name}") for name in columns],
        )
        .filter(as_long_as)
    )
    running_window = (
        Window.partitionBy(*by, "_chunk")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(running_window)
        for name in columns
    }
    totals = chunked.join(offsets, [*by, "_chunk"]).withColumns(running_cols)
    return totals.filter(as_long_as).drop("_chunk")


def add_global_running_totals(
    df: DataFrame, order: Sequence[Column | str], columns: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``position`` in a total order, and running totals of the given columns.

    Chunks are sampled range partitions, so they stay balanced regardless of ties. They are
    materialized because resampling could shift the partition boundaries.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    with_counter = materialize(partitioned).withColumn("_row", lit(1))
    totals = add_running_totals(
        with_counter, ["_row", *columns], order=order, chunk=col("_range")
    )
    return totals.withColumnRenamed("running__row", "position").drop(
        "_range", "_row", "total__row"
    )


def value_counts(
    df: DataFrame, value_col: str, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Count the ``rows`` for each distinct non-null numeric value in each group.

    Also adds ``running_rows``, in ascending value order, and ``total_rows``. ``extra_aggs`` are
    additional aggregates over the rows that share a value.
    """
    counts = (
        df.dropna(subset=value_col)
        .groupBy(*by, value_col)
        .agg(count("*").alias("rows"), *extra_aggs)
    )
    return add_running_totals(
        counts, ["rows"], order=[value_col], chunk=_log_bucket(value_col), by=by
    )


def quantile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile over :func:`value_counts` output."""
    reaches_percentile = col("running_rows") * 100 >= col("total_rows") * percent
    return F.min(when(reaches_percentile, col(value_col)))


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    percentiles: Mapping[str, int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with the named quantiles of a numeric column."""
    quantiles = [
        quantile(value_col, percent).alias(name)
        for name, percent in percentiles.items()
    ]
    return value_counts(df, value_col, by).groupBy(*by).agg(*quantiles)


def dense_rank(
    df: DataFrame,
    value_col: str,
    rank_col: str,
    by: Sequence[str] = (),
    top: int | None = None,
) -> DataFrame:
    """Rank rows by a numeric column, descending; ties share a rank and no rank is skipped.

    Only distinct values are ranked, so any number of rows can tie. If ``top`` is set, only rows in
    the first ``top`` ranks are kept. ``df`` is read twice, so it should be materialized.
    """
    distinct_values = df.select(*by, value_col).distinct()
    if top is None:
        running_counts = add_running_totals(
            distinct_values.withColumn("levels", lit(1)),
            ["levels"],
            order=[desc(value_col)],
            chunk=-_log_bucket(value_col),
            by=by,
        )
        ranks = running_counts.select(
            *by, value_col, col("running_levels").cast("int").alias(rank_col)
        )
    else:
        rank_window = Window.partitionBy(*by).orderBy(desc(value_col))
        ranks = distinct_values.withColumn(rank_col, row_number().over(rank_window))
        # Materializing shows Spark that the ranks are small, so the join need not shuffle df.
        ranks = ranks.filter(col(rank_col) <= top)
        ranks = materialize(ranks) if is_large(df) else ranks
    return skew_join(df, ranks, *by, value_col)


def _log_bucket(value_col: str) -> Column:
    """Return a non-decreasing logarithmic bucket index, with buckets about 1% wide."""
    return floor(signum(value_col) * log2(F.abs(value_col) + 1.0) * CHUNKS_PER_DOUBLING)
