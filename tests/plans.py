"""Test helpers for inspecting Spark query plans and execution metrics."""

from collections.abc import Callable, Iterator

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter


def operators(rows: DataFrame, node_name: str) -> Iterator:
    """Execute a fresh plan for the DataFrame and yield physical operators named ``node_name``."""
    stack = [rows.select("*")._jdf.queryExecution().executedPlan()]
    stack[0].execute().count()
    while stack:
        node = stack.pop()
        if node.nodeName() == node_name:
            yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))


def count_shuffled_rows(rows: DataFrame, column: str) -> int:
    """Execute the DataFrame and count records written by shuffles that include ``column``."""
    return sum(
        exchange.metrics().apply("shuffleRecordsWritten").value()
        for exchange in operators(rows, "Exchange")
        if column in exchange.schema().fieldNames()
    )


def count_scanned_rows(rows: DataFrame, dir_name: str) -> int:
    """Count the rows in the DataFrame's input files under any directory named ``dir_name``."""
    paths = [path for path in rows.inputFiles() if f"/{dir_name}/" in path]
    return sum(pq.read_metadata(path).num_rows for path in paths)


def logical_plan(rows: DataFrame) -> str:
    """Return the optimised logical plan as a string."""
    return rows._jdf.queryExecution().optimizedPlan().toString()


def spy_on_parquet_writes(
    monkeypatch, metric_fn: Callable[[DataFrame], object], *columns: str
) -> list:
    """Return a list that records ``metric_fn(df)`` for each Parquet write with all ``columns``."""
    original_write = DataFrameWriter.parquet
    metrics = []

    def record_and_write(writer, *args, **kwargs):
        if set(columns) <= set(writer._df.columns):
            metrics.append(metric_fn(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return metrics
