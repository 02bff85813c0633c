"""Query wrappers for the streaming jobs: each replays a data folder and returns the final table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, nullif, trim

from tillhouse.feeds import FEEDS, ORDER_ITEMS, ORDERS, Feed, union_feeds
from tillhouse.incremental import figures
from tillhouse.incremental.monitors import LINE_ALERTS, LOAD_METRICS
from tillhouse.sources.datasets import read_archive
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.store import Store, Table
from tillhouse.streaming.replay import replay_files, replay_rows
from tillhouse.warehouse.model import open_model
from tillhouse.warehouse.tables import CLEAN_ORDERS, FACT_SALES, STAGING


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each incoming CSV file exactly once, and count rows and distinct keys per load."""
    root = scratch_folder(spark, "stream")
    replay_files(root, {feed: read_archive(spark, data_dir, feed) for feed in FEEDS})
    store = Store(spark, root)

    def compute_load_counts(feed: Feed) -> DataFrame:
        key_count = count_distinct(nullif(trim(feed.key), lit("")))
        by_load = store.read(STAGING[feed]).groupBy("loaded_at")
        return by_load.agg(
            count("*").alias("staged_rows"), key_count.alias("distinct_keys")
        )

    return union_feeds(compute_load_counts)


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the clean orders from a stream of order versions that may arrive out of order."""
    return _replay_to_store(spark, data_dir, CLEAN_ORDERS, [ORDERS]).read(CLEAN_ORDERS)


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the sales fact from both streams, whether a line or its order arrives first."""
    return _replay_to_store(spark, data_dir, FACT_SALES).read(FACT_SALES)


def stream_daily_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue and order KPIs, restating past days as returns arrive."""
    return figures.read_daily_kpis(
        _replay_to_store(spark, data_dir, figures.DAILY_TOTALS)
    )


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the most ordered products over a one-week sliding window of incoming lines."""
    store = _replay_to_store(spark, data_dir, figures.WINDOW_UNITS, [ORDER_ITEMS])
    return figures.get_trending_products(store)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each feed's daily volume, missing keys and duplicate keys as rows are staged."""
    return _replay_to_store(spark, data_dir, LOAD_METRICS).read(LOAD_METRICS)


def stream_unmatched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an alert for each line that had no matching order a day after it was loaded."""
    return _replay_to_store(spark, data_dir, LINE_ALERTS).read(LINE_ALERTS)


def _replay_to_store(
    spark: SparkSession, data_dir: str, live_table: Table, feeds: Sequence[Feed] = FEEDS
) -> Store:
    root = scratch_folder(spark, "stream")
    model = open_model(spark, data_dir)
    replay_rows(root, {feed: model.staged(feed) for feed in feeds}, [live_table])
    return Store(spark, root)
