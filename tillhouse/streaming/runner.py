"""Run streaming queries that merge staged rows into a store.

Each micro-batch is merged as one delivery, identified by its batch id. Its staged rows and all
downstream updates are committed atomically, so a batch that Spark retries after a restart is
detected and skipped. Staging also tracks ingested CSV files, so none is staged twice after a
rebuild or a lost checkpoint. All state lives in the stored tables: there is no watermark, and rows
are never dropped for arriving late.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import Feed
from tillhouse.incremental.merge import add_incremental_tables, merge_delivery
from tillhouse.operators.sizing import estimate_task_count
from tillhouse.sources.csv_feeds import SOURCE_FILE, WATCH_OPTIONS
from tillhouse.sources.store import Store, Table


def watch_staged(
    spark: SparkSession, folder: str, feed: Feed, files_per_batch: int = 1000
) -> DataFrame:
    """Read a stream of staged rows from Parquet files arriving under a folder."""
    reader = spark.readStream.options(
        **WATCH_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(feed.staged_schema).parquet(folder)


def start(
    spark: SparkSession,
    root: str,
    streams: Mapping[Feed, DataFrame],
    live_tables: Iterable[Table] = (),
    *,
    name: str = "stream",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that stages the streams in the store at ``root`` and updates its tables.

    ``live_tables`` are added to the store's existing tables. ``every`` is the trigger interval,
    such as "1 minute"; without it, the query processes all available data and stops. Restarting
    with the same ``name`` resumes from the checkpoint.
    """
    add_incremental_tables(Store(spark, root), live_tables, streams)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch ids restart if the checkpoint is lost, but then the query id changes too.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        try:
            # Cache CSV batches to parse them only once. Rereading Parquet is faster than caching.
            rows = _cache_batch(batch) if SOURCE_FILE in batch.columns else batch
            delivery = {feed: rows.filter(col("feed") == feed.name) for feed in streams}
            merge_delivery(Store(spark, root), f"{name} {query_id}", delivery, batch_id)
        finally:
            batch.unpersist()

    combined, *other_streams = [
        rows.withColumn("feed", lit(feed.name)) for feed, rows in streams.items()
    ]
    for stream in other_streams:
        combined = combined.unionByName(stream, allowMissingColumns=True)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        combined.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", f"{root}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def _cache_batch(batch: DataFrame) -> DataFrame:
    """Cache a batch for all feeds, and size its tasks by its rows instead of its many files."""
    # Counting the RDD populates the cache in the same pass; DataFrame.count() takes two passes.
    row_count = batch.persist().select()._jdf.rdd().count()
    cores = batch.sparkSession.sparkContext.defaultParallelism
    return batch.coalesce(max(estimate_task_count(row_count), cores))
