"""Lookup queries on the sales fact table and staging.

Monthly partitions, sorted files and Bloom filters are used instead of secondary indexes.
"""

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, trim

from tillhouse.feeds import FEEDS, Feed, union_feeds
from tillhouse.operators.rows import drop_missing_keys
from tillhouse.sources.store import Store
from tillhouse.warehouse.staging import StagingSnapshot
from tillhouse.warehouse.tables import FACT_SALES


def get_lines_between(store: Store, start_date: date, end_date: date) -> DataFrame:
    """Return order lines in an inclusive date range, pruning other months before file listing."""
    months = [
        m
        for m in store.folders(FACT_SALES)
        if f"{start_date:%Y-%m}" <= m <= f"{end_date:%Y-%m}"
    ]
    return store.read(FACT_SALES, months).filter(
        col("order_date").between(start_date, end_date)
    )


def get_lines_by_id(store: Store, id_column: str, value: str | None) -> DataFrame:
    """Return the order lines for one customer, product or order."""
    return store.read(FACT_SALES).filter(col(id_column) == value)


def get_latest_line(store: Store) -> Row | None:
    """Return the latest order line by date, then highest ID, reading only the last partition."""
    latest_month_df = store.read(FACT_SALES, sorted(store.folders(FACT_SALES))[-1:])
    return latest_month_df.orderBy(desc("order_date"), desc("order_item_id")).first()


def get_latest_order_ids(staging: StagingSnapshot) -> DataFrame:
    """Return the distinct trimmed ``order_id`` values in the latest load of either feed."""

    def get_feed_order_ids(feed: Feed) -> DataFrame:
        df = staging.rows(feed)
        latest_load = df.filter(col("loaded_at") == df.agg(F.max("loaded_at")).scalar())
        return latest_load.select(trim("order_id").alias("order_id"))

    return drop_missing_keys(
        union_feeds(get_feed_order_ids).select("order_id"), "order_id"
    ).distinct()


def get_delivery_history(staging: StagingSnapshot, orders: DataFrame) -> DataFrame:
    """Return all staged rows from either feed for the given orders, with their raw values."""
    columns = dict.fromkeys(name for feed in FEEDS for name in feed.columns)

    def get_feed_history(feed: Feed) -> DataFrame:
        raw_cols = [
            name if name in feed.columns else f"string(NULL) AS {name}"
            for name in columns
        ]
        matches = staging.lookup(feed, orders)
        return matches.selectExpr("trim(order_id) AS order_key", *raw_cols, "loaded_at")

    return union_feeds(get_feed_history)
