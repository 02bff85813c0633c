"""Helpers for applying vectorized functions to a column in slices of bounded size."""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text, or list elements, per slice. Intermediate arrays are tens of times larger.
SLICE_SIZE = 1 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[Iterator[pa.Array]], Iterable[Sequence]]


def sanitize_text(column: str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield consecutive slices of about ``size`` bytes or list elements, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff(np.cumsum(lengths) // size, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


@contextmanager
def small_batches(spark: SparkSession, size: int = 8 << 20) -> Iterator[None]:
    """Limit Arrow batches to ``size`` bytes for actions run inside this context.

    The JVM and the worker each hold several copies of a batch outside Spark's managed memory.
    """
    previous_size = spark.conf.get(_MAX_BATCH_BYTES_CONF)
    spark.conf.set(_MAX_BATCH_BYTES_CONF, size)
    try:
        yield
    finally:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, previous_size)


def frugal(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Wrap a task function to release unused memory to the OS when it finishes.

    Spark keeps idle Python workers of every type alive, and their allocators would otherwise each
    retain the peak memory used by any task.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return wrapper


def add_batch_columns(
    df: DataFrame,
    source: Column,
    schema_ddl: str,
    batch_fn: BatchFunction,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Add or replace the columns declared in ``schema_ddl``, without a shuffle.

    ``batch_fn`` runs once per task. It receives slices of ``source`` and yields, for each slice,
    one array or list per field. The other columns never leave the JVM.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    @frugal
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in batch_fn(
            batch[part] for batch in batches for part in iter_slices(batch, size)
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema).to_struct_array()

    temp_column = f"_{uuid4().hex}"
    # Mark as nondeterministic, or the optimiser inlines the UDF in later filters and runs it twice.
    batch_udf = process_batches.asNondeterministic()
    output_columns = {name: col(temp_column)[name] for name in schema.names}
    return (
        df.withColumn(temp_column, batch_udf(source))
        .withColumns(output_columns)
        .drop(temp_column)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_list_array(
    lengths: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Split the values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors of length ``width`` to a float64 matrix with one row per vector."""
    values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    return values.reshape(len(vectors), width)
