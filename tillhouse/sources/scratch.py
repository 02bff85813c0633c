"""Scratch space for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_concurrently
from tillhouse.sources.filesystem import Folder

Key = TypeVar("Key")

COMPRESSION = "zstd"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that is shared by all executors and deleted when the application exits."""
    return Folder(spark, _get_shared_root(spark)).create_temporary(
        f"tillhouse-{purpose}"
    )


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the rows to a new Parquet folder, in scratch space by default, and read them back.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins the
    actual data size instead of an estimate.
    """
    spark = rows.sparkSession
    folder = folder or f"{scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(folder, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_all(
    dfs: Mapping[Key, DataFrame],
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> dict[Key, DataFrame]:
    """Materialize several DataFrames concurrently and return them under the same keys."""
    if not dfs:
        return {}
    spark = next(iter(dfs.values())).sparkSession
    return dict(zip(dfs, run_concurrently(spark, dfs.values(), materialize_fn)))


class Workspace:
    """Tracks a job's intermediate results so they can be deleted once they are superseded."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self._folder = Folder(spark, parent or _get_shared_root(spark))
        self._results: dict[str, DataFrame] = {}

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows, retaining the files until :meth:`release` or application exit."""
        path = self._folder.create_temporary("tillhouse-step")
        materialized = self._results[path] = materialize(rows, f"{path}/rows")
        return materialized

    def release(self, *retained_dfs: DataFrame) -> None:
        """Delete all materialized results except ``retained_dfs``."""
        for path, df in list(self._results.items()):
            if not any(df is retained_df for retained_df in retained_dfs):
                self._folder.remove_temporary(path)
                del self._results[path]

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's result and delete all earlier results."""
        materialized = self.keep(rows)
        self.release(materialized)
        return materialized


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, for steps that materialize their output.

    Otherwise shuffle files from all steps accumulate until the next garbage collection.
    """
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
