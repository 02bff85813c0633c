"""Batch and streaming readers that load CSV feeds as raw strings with a load timestamp.

The first line of each file is always skipped, as are whitespace-only lines. Every remaining line
produces one row: missing fields are empty, extra fields are ignored and nothing is trimmed. Lines
end in LF or CRLF and multiline fields are not supported, so large files are splittable.

Files under a partition folder such as ``loaded_at=2024-01-31T17_05_00`` use that load timestamp.
Other files use their modification time in UTC. A file is identified by its path and load timestamp,
and ``source_file`` is a hash of the two.
"""

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    from_csv,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    when,
    xxhash64,
)

from tillhouse.feeds import Feed
from tillhouse.functions.text import is_white_space

SOURCE_FILE = "source_file"
# By default a stream ignores files whose modification time is a week behind the newest.
WATCH_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
FIELD_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "maxColumns": "1000000",
}


def read_feed(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    loaded_at: datetime | None = None,
    *,
    with_source: bool = False,
) -> DataFrame:
    """Read a feed folder recursively; ``loaded_at`` overrides the per-file load timestamps."""
    df = _parse_csv(
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True), feed
    )
    df = df if with_source else df.drop(SOURCE_FILE)
    return df if loaded_at is None else add_load_timestamp(df, loaded_at)


def watch_feed(
    spark: SparkSession, folder: str, feed: Feed, files_per_batch: int = 1000
) -> DataFrame:
    """Stream files of any age from a feed folder, including the ``source_file`` column."""
    reader = spark.readStream.options(
        **WATCH_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return _parse_csv(reader.text(folder, lineSep="\n"), feed)


def add_load_timestamp(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Set ``loaded_at`` on every row to the given timezone-naive UTC timestamp."""
    return df.withColumn("loaded_at", lit(loaded_at.isoformat()).cast("timestamp_ntz"))


def unpack_archive(archive: DataFrame, folder: str, *partition_columns: str) -> None:
    """Append archived CSV files to a feed folder, partitioned by load timestamp.

    ``partition_columns`` precede ``loaded_at`` in the partition path. The writer appends an extra
    line terminator to each file, which does not produce a row when read.
    """
    timestamp = translate(col("loaded_at").cast("string"), " :", "T_")
    (
        archive.repartition(
            archive.sparkSession.sparkContext.defaultParallelism, "file_id"
        )
        .select(*partition_columns, timestamp.alias("loaded_at"), "csv_text")
        .write.mode("append")
        .partitionBy(*partition_columns, "loaded_at")
        .option("maxRecordsPerFile", 1)
        .text(folder, lineSep="\r\n")
    )


def _parse_csv(text_df: DataFrame, feed: Feed) -> DataFrame:
    # Batch and streaming readers differ in the number of slashes after the scheme.
    path = replace("_metadata.file_path", lit(":///"), lit(":/"))
    first_split_id = when(col("_metadata.file_block_start") == 0, xxhash64(path))
    lines = text_df.select(
        when(~_is_first_line(first_split_id), col("value")).alias("line"),
        _load_time().alias("loaded_at"),
        xxhash64(path).alias("path"),
    )
    schema = ", ".join(f"{name} string" for name in feed.columns)
    fields = from_csv(regexp_replace("line", r"\r\z", ""), schema, FIELD_OPTIONS)
    return (
        lines.filter(~is_white_space("line"))
        .withColumn("fields", fields)
        .select(
            "fields.*", "loaded_at", xxhash64("path", "loaded_at").alias(SOURCE_FILE)
        )
        .fillna("")
    )


def _load_time() -> Column:
    path_timestamp = regexp_extract(
        "_metadata.file_path", r"/loaded_at=([0-9T_.-]+)/", 1
    )
    # Adding an offset to the epoch avoids the session time zone and ambiguous DST hours.
    epoch_offset = expr(
        "unix_micros(_metadata.file_modification_time) * INTERVAL 1 MICROSECOND"
    )
    modified_at = expr("TIMESTAMP_NTZ '1970-01-01'") + epoch_offset
    return coalesce(
        translate(path_timestamp, "_", ":").try_cast("timestamp_ntz"), modified_at
    )


def _is_first_line(first_split_id: Column) -> Column:
    """Flag the first line of each file without shuffling or sending text to Python workers.

    The CSV reader's ``header`` option skips the first non-blank line, which drops a row when a file
    starts with an empty line. ``first_split_id`` identifies the file in its first split and is null
    in later splits, so each change to a new non-null value marks the start of a file.
    """

    @arrow_udf("boolean")
    def is_file_start(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = None
        for file_ids in batches:
            runs = pc.run_end_encode(file_ids)
            start = 0
            is_first = np.zeros(len(file_ids), bool)
            for file_id, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                is_first[start] = file_id not in (None, previous_id)
                previous_id, start = file_id, end
            yield pa.array(is_first)

    # The result depends on row order, so filters must not be pushed down past this UDF.
    return is_file_start.asNondeterministic()(first_split_id)
