"""Approximate heavy hitters per group, using fixed-size summaries."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize


def find_heavy_hitters(df: DataFrame, min_share: float, max_error: float) -> DataFrame:
    """Return every ``item`` that may have at least ``min_share`` of its ``group``'s ``weight``.

    The result has the item's estimated ``weight`` and the group's exact ``total``. Estimates never
    overcount, and undercount by less than ``max_error`` of the total. Items must not be null and
    weights must be positive integers.

    Each task keeps a weighted Misra-Gries summary of ``1 / max_error`` counters per group. The
    summaries are merged by addition (Agarwal et al., 2012) and are the only data shuffled.
    """
    num_counters = int(1 / max_error) + 1

    def summarize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = totals = None
        for batch in batches:
            totals = (
                pd.concat([totals, batch])
                .groupby("group", as_index=False)["weight"]
                .sum()
            )
            counters = (
                pd.concat([summary, batch])
                .groupby(["group", "item"], as_index=False)
                .sum()
            )
            rank = counters.groupby("group")["weight"].rank(
                method="first", ascending=False
            )
            overflow = counters["weight"].where(rank > num_counters, 0)
            counters["weight"] -= overflow.groupby(counters["group"]).transform("max")
            summary = counters[counters["weight"] > 0]
        if totals is not None:
            yield summary
            yield totals.assign(item=None)

    weighted = df.select("group", "item", col("weight").cast("bigint"))
    summaries = weighted.mapInPandas(summarize_partition, weighted.schema.toNullable())
    merged = materialize(
        summaries.groupBy("group", "item").agg(F.sum("weight").alias("weight"))
    )
    totals = merged.where("item IS NULL").select("group", col("weight").alias("total"))
    estimates = skew_join(merged.where("item IS NOT NULL"), totals, "group")
    return estimates.where(col("weight") >= col("total") * (min_share - max_error))
