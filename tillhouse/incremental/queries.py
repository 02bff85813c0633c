"""Incremental merge queries that build tables from a data folder and then apply updates."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from tillhouse.feeds import FEEDS, ORDER_ITEMS, ORDERS, Feed
from tillhouse.functions.numbers import sum_money, zero_if_null
from tillhouse.incremental.deltas import Delta, compute_fact_changes
from tillhouse.incremental.merge import add_incremental_tables, merge_delivery
from tillhouse.plans import publishing, views
from tillhouse.plans.layers import link_staging
from tillhouse.sources.datasets import read_updates
from tillhouse.sources.scratch import materialize, scratch_folder
from tillhouse.sources.store import Store, Table, create_scratch_store
from tillhouse.warehouse import tables
from tillhouse.warehouse.model import TABLE_BUILDERS, SalesModel
from tillhouse.warehouse.staging import StagingSnapshot


def upsert_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean orders, then merge the next delivery into them."""
    return _build_merged_model(spark, data_dir, [tables.CLEAN_ORDERS], [ORDERS]).orders


def upsert_clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean order items, then merge the next delivery, deleting voided items."""
    return _build_merged_model(
        spark, data_dir, [tables.CLEAN_ORDER_ITEMS], [ORDER_ITEMS]
    ).items


def upsert_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the customer dimension, then upsert the customers changed by the next delivery."""
    return _build_merged_model(
        spark, data_dir, [tables.DIM_CUSTOMERS], [ORDERS]
    ).customers


def upsert_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the product dimension, then upsert the products changed by the next delivery."""
    return _build_merged_model(spark, data_dir, [tables.DIM_PRODUCTS]).products


def upsert_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact and date tables, then merge the next delivery into the affected months."""
    return _build_merged_model(
        spark, data_dir, [tables.FACT_SALES, tables.DIM_DATE]
    ).fact


def refresh_customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the customer mart, then recompute only the customers affected by the next delivery."""
    return _build_merged_model(spark, data_dir, [tables.CUSTOMER_KPIS]).customer_kpis


def fact_sales_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the fact rows that the next delivery inserts, updates or deletes."""
    store = _stored(spark, data_dir, [])
    return compute_fact_changes(
        Delta(store, StagingSnapshot(store), _read_feed_updates(spark, data_dir))
    )


def publish_live_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views and read customer metrics from new sessions before and after a merge."""
    store = _stored(spark, data_dir, TABLE_BUILDERS)
    database = f"shop_{uuid4().hex}"
    views.publish_live_views(store, database)
    folder = scratch_folder(spark, "readings")
    before = materialize(
        _read_views(spark.newSession(), database, "before"), f"{folder}/before"
    )
    merge_delivery(store, "updates", _read_feed_updates(spark, data_dir))
    materialize(_read_views(spark.newSession(), database, "after"), f"{folder}/after")
    return spark.read.schema(before.schema).parquet(
        f"{folder}/before", f"{folder}/after"
    )


def _stored(
    spark: SparkSession,
    data_dir: str,
    target_tables: Iterable[Table],
    feeds: Sequence[Feed] = FEEDS,
) -> Store:
    store = create_scratch_store(spark, "warehouse")
    link_staging(store, data_dir, feeds)
    add_incremental_tables(store, target_tables, feeds)
    return store


def _read_feed_updates(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> dict[Feed, DataFrame]:
    return {feed: read_updates(spark, data_dir, feed) for feed in feeds}


def _build_merged_model(
    spark: SparkSession,
    data_dir: str,
    target_tables: Sequence[Table],
    feeds: Sequence[Feed] = FEEDS,
) -> SalesModel:
    store = _stored(spark, data_dir, target_tables, feeds)
    merge_delivery(store, "updates", _read_feed_updates(spark, data_dir, feeds))
    return SalesModel.from_store(store)


def _read_views(session: SparkSession, database: str, phase: str) -> DataFrame:
    """Return per-customer metrics from both views, resolving them by catalog name only."""
    metrics = {
        "sales_lines": count("*"),
        "categories": count_distinct("category"),
        "net_revenue": sum_money("net_revenue"),
    }
    sales = session.table(f"{database}.{views.SALES_VIEW}").groupBy("customer_id")
    sales = sales.agg(*(metric.alias(name) for name, metric in metrics.items()))
    customers = session.table(f"{database}.{views.CUSTOMER_VIEW}")
    return customers.join(sales, "customer_id", "left").select(
        lit(phase).alias("phase"),
        *("customer_id", "segment", "total_orders", "lifetime_value"),
        *(zero_if_null(name).alias(name) for name in metrics),
    )
