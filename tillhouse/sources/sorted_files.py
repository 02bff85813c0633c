"""Parquet files sorted by id, with per-file min/max bounds for data skipping on lookups."""

import json
from collections.abc import Iterable
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    lpad,
    pandas_udf,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tillhouse.functions.text import trim_to_empty
from tillhouse.session import run_concurrently
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.store import COMPRESSION

ROWS_PER_FILE = 4_000_000
# The sort key column. Its Parquet statistics let readers skip pages.
POSITION_COLUMN = "_position"
# Sidecar index of each file's min and max sort key. The underscore hides it from Spark's readers.
BOUNDS_FILE = "_bounds.json"
# Adjacent ranges are merged when a lookup would exceed this many range predicates.
MAX_PUSHDOWN_RANGES = 64


def write_sorted(
    df: DataFrame, id_column: str, folder: str, across_files: bool = True
) -> None:
    """Write rows to a new folder sorted by trimmed id, leaving their values unchanged.

    If ``across_files`` is false, each file is sorted independently without a shuffle. File ranges
    may then overlap, so looking up an id reads a page from several files instead of one.
    """
    spark = df.sparkSession
    partitioned = with_sort_key = df.withColumn(POSITION_COLUMN, _position(id_column))
    if across_files:
        # Salt with the source partition id to spread a hot key across tasks.
        salted = with_sort_key.withColumn("_origin", spark_partition_id())
        partitioned = salted.repartitionByRange(POSITION_COLUMN, "_origin").drop(
            "_origin"
        )
    writer = partitioned.sortWithinPartitions(POSITION_COLUMN).write.option(
        "maxRecordsPerFile", ROWS_PER_FILE
    )
    writer = writer.option("parquet.column.statistics.enabled", "true")
    writer.parquet(folder, compression=COMPRESSION)
    output = Folder(spark, folder)
    names = output.glob("*.parquet")
    bounds = run_concurrently(
        spark, names, lambda name: output.read_bounds(name, POSITION_COLUMN)
    )
    index_entries = [
        [name, *min_max] for name, min_max in zip(names, bounds) if min_max
    ]
    output.create_text(BOUNDS_FILE, json.dumps(index_entries))


def read_by_id_ranges(
    folders: Iterable[str], schema: StructType, ids: DataFrame
) -> DataFrame:
    """Read the key ranges that cover ``ids``. The result may include rows with nearby ids."""
    spark = ids.sparkSession
    file_index = {
        f"{folder}/{name}": bounds
        for folder in folders
        for name, *bounds in json.loads(Folder(spark, folder).read_text(BOUNDS_FILE))
    }
    bounds = np.array(list(file_index.values()), object).reshape(-1, 2)
    id_ranges = _compute_id_ranges(ids, np.unique(bounds)) if file_index else bounds
    overlap_end = id_ranges[:, 0].searchsorted(bounds[:, 1], "right")
    overlap_start = id_ranges[:, 1].searchsorted(bounds[:, 0], "left")
    paths = [
        path
        for path, overlaps in zip(file_index, overlap_end > overlap_start)
        if overlaps
    ]
    df = spark.read.schema(
        StructType(list(schema)).add(POSITION_COLUMN, "string")
    ).parquet(*paths)
    range_groups = np.array_split(id_ranges, MAX_PUSHDOWN_RANGES) if paths else []
    predicates = [
        col(POSITION_COLUMN).between(group[0, 0], group[-1, 1])
        for group in range_groups
        if len(group)
    ]
    return df.where(reduce(or_, predicates, lit(False))).drop(POSITION_COLUMN)


def _compute_id_ranges(ids: DataFrame, boundaries: np.ndarray) -> np.ndarray:
    """Bucket ids at and between file boundaries and return the sorted min/max keys per bucket.

    The rows collected to the driver are bounded by the file count, regardless of the id count.
    """

    @pandas_udf("long")
    def assign_bucket(keys: pd.Series) -> pd.Series:
        return pd.Series(
            sum(boundaries.searchsorted(keys, side) for side in ("left", "right"))
        )

    buckets = ids.select(_position(*ids.columns).alias(POSITION_COLUMN)).groupBy(
        assign_bucket(POSITION_COLUMN)
    )
    ranges = buckets.agg(F.min(POSITION_COLUMN), F.max(POSITION_COLUMN)).collect()
    return np.array([row[1:] for row in sorted(ranges)], object).reshape(-1, 2)


def _position(id_column: str) -> Column:
    """Build a length-prefixed sort key, so that sequential numeric ids stay adjacent."""
    id_prefix = left(trim_to_empty(id_column), lit(99))
    return concat(lpad(length(id_prefix).cast("string"), 2, "0"), id_prefix)
