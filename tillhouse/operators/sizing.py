"""Task and partition sizing for workloads where Spark's defaults fall short.

Spark sizes a task by the compressed bytes it reads. A stage that sorts those rows, or generates
and counts pairs of them, needs many times that much memory.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import configured

# Below this size, a full shuffle costs less than the extra jobs and files needed to avoid it.
LARGE_INPUT_BYTES = 16 << 20
SCAN_TASK_BYTES = 32 << 20
SHUFFLE_TASK_BYTES = 6 << 20
TASK_ROWS = 200_000
# A join partition is split only if it also exceeds this multiple of the median partition size.
SKEW_FACTOR = 2
# Cap the partition count, since a source of unknown size reports the maximum possible size.
MAX_PARTITIONS = 1 << 15


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's source files, counted once per scan."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    file_sources = [
        source for source in sources if source.nodeName() == "LogicalRelation"
    ]
    return sum(source.relation().sizeInBytes() for source in file_sources)


def is_large(df: DataFrame) -> bool:
    """Return whether the input is large enough that avoiding a shuffle is worthwhile."""
    return estimate_input_bytes(df) >= LARGE_INPUT_BYTES


def estimate_task_count(row_count: int) -> int:
    """Return the number of tasks needed to fit this many rows comfortably in memory."""
    return row_count // TASK_ROWS + 1


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Cap the scan partition size for actions in this block so each task can sort in memory."""
    max_partition_bytes = min(spark._jconf.filesMaxPartitionBytes(), SCAN_TASK_BYTES)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}):
        yield


@contextmanager
def small_tasks(source: DataFrame, at_least: int = 1) -> Iterator[None]:
    """Scale the task count, rather than the task size, with ``source`` for actions in this block.

    Joins split a hot key once it exceeds the target task size, instead of Spark's default 256 MB.
    Stages with high fan-out can set ``at_least`` to request a minimum number of shuffle partitions.
    """
    spark = source.sparkSession
    aqe_prefix = "spark.sql.adaptive"
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_keys = (
        f"{aqe_prefix}.advisoryPartitionSizeInBytes",
        f"{aqe_prefix}.skewJoin.skewedPartitionThresholdInBytes",
    )
    target_partitions = max(
        estimate_input_bytes(source) // SHUFFLE_TASK_BYTES, at_least
    )
    num_partitions = max(
        spark._jconf.numShufflePartitions(), min(target_partitions, MAX_PARTITIONS)
    )
    settings = {
        **{
            key: min(parse_bytes(spark.conf.get(key)), SHUFFLE_TASK_BYTES)
            for key in size_keys
        },
        f"{aqe_prefix}.skewJoin.skewedPartitionFactor": SKEW_FACTOR,
        f"{aqe_prefix}.coalescePartitions.initialPartitionNum": num_partitions,
    }
    with small_scans(spark), configured(spark, settings):
        yield
