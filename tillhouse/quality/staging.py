"""Data-quality checks on a feed's staged rows, before cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    isnull,
    length,
    lit,
    map_from_arrays,
    trim,
    when,
)

from tillhouse.feeds import Feed
from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.text import trim_to_empty
from tillhouse.operators.joins import semi_join, sieve
from tillhouse.operators.rows import keep_latest
from tillhouse.warehouse.cleaning import filter_keyed_versions


def key_violations(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return the trimmed keys that are missing or duplicated, with their row counts."""
    key_counts = staged.groupBy(trim_to_empty(feed.key).alias("key_value")).count()
    is_missing = col("key_value") == ""
    return key_counts.filter(is_missing | (col("count") > 1)).select(
        "key_value",
        when(is_missing, "missing").otherwise("repeated").alias("violation"),
        col("count").alias("row_count"),
    )


def column_profile(staged: DataFrame, feed: Feed) -> DataFrame:
    """Count the null, blank, distinct and overlong values in each string column.

    Returns one row per column, even for an empty feed.
    """

    def count_where(condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, col("rows"))))

    cells = staged.unpivot([], feed.columns, "column_name", "value").withColumn(
        "rows", lit(1)
    )
    placeholders = staged.sparkSession.range(1).select(
        explode(lit(feed.columns)).alias("column_name"), lit(0).alias("rows")
    )
    value_counts = (
        cells.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    max_lengths = map_from_arrays(lit(feed.columns), lit(list(feed.widths.values())))
    null_count = count_where(isnull("value"))
    blank_count = count_where(trim("value") == "")
    is_required = col("column_name").isin(*feed.required)
    return value_counts.groupBy("column_name").agg(
        F.sum("rows").alias("total_rows"),
        null_count.alias("null_rows"),
        blank_count.alias("blank_rows"),
        count("value").alias("distinct_values"),
        F.max(length("value")).alias("max_length"),
        count_where(length("value") > max_lengths[col("column_name")]).alias(
            "overlong_rows"
        ),
        when(is_required, null_count + blank_count)
        .otherwise(0)
        .alias("required_violations"),
    )


def redelivery_conflicts(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return the keys with conflicting versions in their latest load, and the differing columns.

    Candidates are found from keys and load timestamps alone, so few full rows need to be compared.
    """
    versions = filter_keyed_versions(staged, feed)
    counts = versions.groupBy(feed.key, "loaded_at").count()
    candidates = (
        keep_latest(counts, [feed.key], ["loaded_at"]).filter("count > 1").drop("count")
    )
    diff_cols = [when(_has_multiple_values(name), name) for name in feed.attributes]
    return (
        semi_join(sieve(versions, candidates).distinct(), candidates)
        .groupBy(col(feed.key).alias("key_value"), "loaded_at")
        .agg(
            count("*").alias("variants"),
            concat_ws(",", *diff_cols).alias("differing_columns"),
        )
        .filter("variants > 1")
    )


def _has_multiple_values(column: str) -> Column:
    """Return whether a group has more than one distinct value, counting null as a value."""
    is_partly_null = count(column).between(1, count("*") - 1)
    return is_partly_null | (F.min(column) != F.max(column))
