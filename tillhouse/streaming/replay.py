"""Replay historical data through a streaming job, to backfill a store or test restarts.

Load months are assigned to replay rounds round-robin, so much of the data arrives out of order.
After each round lands in the watched folders, the job resumes from its checkpoint, processes all
available data and stops.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, month, pmod, year

from tillhouse.feeds import Feed
from tillhouse.session import configured, run_concurrently
from tillhouse.sources.csv_feeds import unpack_archive, watch_feed
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.store import COMPRESSION, Table
from tillhouse.streaming import runner

REPLAY_ROUNDS = 3
# By default Spark launches one listing task per file in a batch.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# With fewer concurrent writers than output partitions, a task first sorts its rows by partition.
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def replay_rows(
    root: str,
    staged: Mapping[Feed, DataFrame],
    live_tables: Sequence[Table],
    num_rounds: int = REPLAY_ROUNDS,
) -> None:
    """Stream staged rows into a new store."""

    def write_rounds(feed: Feed, folder: str) -> None:
        rows_with_round = staged[feed].withColumn(
            "wave", _assign_replay_round(num_rounds)
        )
        rows_with_round.write.parquet(
            folder, partitionBy="wave", compression=COMPRESSION
        )

    _replay(
        root,
        staged,
        write_rounds,
        runner.watch_staged,
        live_tables,
        num_rounds,
        {_MAX_FILE_WRITERS_KEY: num_rounds + 1},
    )


def replay_files(
    root: str, archives: Mapping[Feed, DataFrame], num_rounds: int = REPLAY_ROUNDS
) -> None:
    """Stream archived CSV files into the staging tables of a new store."""

    def write_rounds(feed: Feed, folder: str) -> None:
        unpack_archive(
            archives[feed].withColumn("wave", _assign_replay_round(num_rounds)),
            folder,
            "wave",
        )

    _replay(root, archives, write_rounds, watch_feed, (), num_rounds, {})


def _assign_replay_round(num_rounds: int) -> Column:
    return pmod(year("loaded_at") * 12 + month("loaded_at"), lit(num_rounds))


def _replay(
    root: str,
    history: Mapping[Feed, DataFrame],
    write_rounds: Callable[[Feed, str], None],
    read_stream: Callable[[SparkSession, str, Feed], DataFrame],
    live_tables: Sequence[Table],
    num_rounds: int,
    write_conf: Mapping[str, int],
) -> None:
    spark = next(iter(history.values())).sparkSession
    work_dir = Folder(spark, scratch_folder(spark, "replay"))
    with configured(spark, write_conf):
        run_concurrently(
            spark,
            history,
            lambda feed: write_rounds(feed, f"{work_dir.path}/pending/{feed.name}"),
        )
    streams = {
        feed: read_stream(spark, work_dir.create_folder(f"landed/{feed.name}"), feed)
        for feed in history
    }
    for round_index in range(num_rounds):
        for pending_path in work_dir.glob(f"pending/*/wave={round_index}"):
            work_dir.move(pending_path, pending_path.replace("pending", "landed", 1))
        with configured(
            spark, {_LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
        ):
            runner.start(
                spark, root, streams, live_tables, name="replay"
            ).awaitTermination()
