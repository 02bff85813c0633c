"""Checks on delivered CSV files before they are staged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    nullif,
    regexp_replace,
    sha2,
    size,
    split,
    transform,
)

from tillhouse.feeds import Feed
from tillhouse.functions.text import is_white_space
from tillhouse.operators.joins import skew_join

BYTE_ORDER_MARK = "\ufeff"


def audit_files(archive: DataFrame, feed: Feed) -> DataFrame:
    """Check each archived file for an invalid header, wrong field counts and duplicate contents.

    ``repeat_of`` is the first file with the same contents. Only digests and counts are shuffled.
    """
    header = ",".join(feed.columns)
    num_columns = len(feed.columns)
    files = archive.select(
        "file_id",
        sha2("csv_text", 256).alias("digest"),
        split("csv_text", r"\r?\n").alias("lines"),
    )
    data_lines = F.filter(
        "lines", lambda line, index: (index > 0) & ~is_white_space(line)
    )
    file_stats = files.withColumn(
        "widths", transform(data_lines, _count_fields)
    ).select(
        "file_id",
        "digest",
        get("lines", 0).isin(header, BYTE_ORDER_MARK + header).alias("header_ok"),
        size("widths").cast("bigint").alias("data_rows"),
        size(F.filter("widths", lambda n: n < num_columns))
        .cast("bigint")
        .alias("short_rows"),
        size(F.filter("widths", lambda n: n > num_columns))
        .cast("bigint")
        .alias("long_rows"),
    )
    originals = files.groupBy("digest").agg(F.min("file_id").alias("repeat_of"))
    return (
        skew_join(file_stats, originals, "digest")
        .withColumn("repeat_of", nullif("repeat_of", "file_id"))
        .drop("digest")
    )


def _count_fields(line: Column) -> Column:
    return size(split(regexp_replace(line, '"[^"]*"', ""), ","))
