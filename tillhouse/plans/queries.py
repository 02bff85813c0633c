"""Warehouse jobs exposed as queries: each reads a data directory and writes to scratch storage.

Jobs that ingest CSV files first unpack the directory's file archives.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.feeds import FEEDS, ORDER_ITEMS, ORDERS, Feed
from tillhouse.operators.rows import union_all
from tillhouse.plans import layers, lookups, publishing
from tillhouse.plans.rebuild import RebuildStopped, rebuild
from tillhouse.quality import counts
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_feeds import unpack_archive
from tillhouse.sources.datasets import read_archive
from tillhouse.sources.scratch import materialize, scratch_folder
from tillhouse.sources.store import Store, Table, create_scratch_store
from tillhouse.warehouse import tables
from tillhouse.warehouse.model import SalesModel, open_model
from tillhouse.warehouse.staging import StagingSnapshot, compact_staged

log = logging.getLogger(__name__)


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order files into staging as raw strings with a load timestamp."""
    return _stage_feed(spark, data_dir, ORDERS)


def stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order line files into staging as raw strings with a load timestamp."""
    return _stage_feed(spark, data_dir, ORDER_ITEMS)


def load_staging_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds into staging and return the row counts."""
    store = create_scratch_store(spark, "warehouse")
    layers.load_staging(store, _unpack_feeds(spark, data_dir))
    store.commit()
    return counts.staging_counts(SalesModel.from_store(store))


def build_clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate both clean tables, and return the staged and clean row counts."""
    store = _build_warehouse(spark, data_dir)
    layers.build_clean(store)
    store.commit()
    return counts.cleaning_counts(SalesModel.from_store(store))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension and fact tables, enforce key constraints, and return the row counts."""
    store = _build_warehouse(spark, data_dir)
    layers.build_star(store)
    store.commit()
    return counts.star_counts(SalesModel.from_store(store))


def publish_marts_and_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both mart views over a persisted star schema, write the KPIs, and summarize them."""
    store = _build_warehouse(spark, data_dir, [tables.CLEAN_ORDERS])
    layers.build_tables(store, layers.LAYERS["star"], shared=layers.LAYERS["clean"])
    model = SalesModel.from_store(store)
    publishing.publish_views(model)
    kpis = publishing.write_kpis(model, store)
    store.commit()
    return spark.sql(
        """
        SELECT
            (SELECT count(*) FROM vw_sales_analysis) AS sales_rows,
            (SELECT count(*) FROM vw_customer_kpis) AS customer_rows,
            total_net_revenue,
            net_revenue_valid_orders,
            (SELECT average_order_value FROM {average_order_value}) AS average_order_value,
            (SELECT total_units_sold FROM {sales_volume}) AS total_units_sold,
            (SELECT cancellation_rate_pct FROM {cancellation_rate}) AS cancellation_rate_pct,
            (SELECT count(*) FROM {top_products}) AS top_product_rows,
            (SELECT count(*) FROM {monthly_growth}) AS sales_months
        FROM {revenue_summary}
        """,
        **kpis,
    )


def export_marts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both marts as CSV and read the sales export back with its schema."""
    return publishing.import_mart(
        _build_store_with_exports(spark, data_dir), publishing.SALES_MART
    )


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard datasets from the CSV exports and return their control totals."""
    store = _build_store_with_exports(spark, data_dir)
    control_totals = publishing.refresh_dashboard(store)
    store.commit()
    return control_totals


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer from the files of both feeds, and return the customer mart."""
    target = scratch_folder(spark, "warehouse")
    rebuild(spark, *_unpack_feeds(spark, data_dir).values(), target)
    return open_model(spark, target).customer_kpis


def resume_warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: stop a rebuild before the fact table, resume it, and report reused tables."""
    args = (
        spark,
        *_unpack_feeds(spark, data_dir).values(),
        scratch_folder(spark, "warehouse"),
    )
    try:
        rebuild(*args, should_stop=lambda table: table == tables.FACT_SALES)
    except RebuildStopped as exc:
        log.warning("Resuming a rebuild that %s", exc)
    return rebuild(*args, resume=True)


def fact_sales_lookup(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 11, 15),
    end_date: date = date(2025, 12, 15),
) -> DataFrame:
    """Write the fact table and query it by date range and by ID.

    The customer, product and order IDs are taken from the latest order line.
    """
    store = _build_warehouse(spark, data_dir, [tables.FACT_SALES])
    results = {"date": lookups.get_lines_between(store, start_date, end_date)}
    if latest_line := lookups.get_latest_line(store):
        for name in ("customer", "product", "order"):
            results[name] = lookups.get_lines_by_id(
                store, f"{name}_id", latest_line[f"{name}_id"]
            )
    columns = (
        "order_item_id order_id customer_id product_id order_date net_revenue".split()
    )
    return union_all(
        lines.select(lit(name).alias("lookup"), *columns)
        for name, lines in results.items()
    )


def staging_order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact staging, sorted by order, and return the delivery history of the latest orders."""
    store = _build_warehouse(spark, data_dir)
    run_concurrently(spark, FEEDS, lambda feed: compact_staged(store, feed))
    store.commit()
    staging = StagingSnapshot(store)
    return lookups.get_delivery_history(
        staging, materialize(lookups.get_latest_order_ids(staging))
    )


def _unpack_feeds(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> dict[Feed, str]:
    folders = {feed: scratch_folder(spark, feed.archive_table) for feed in feeds}
    archives = {feed: read_archive(spark, data_dir, feed) for feed in feeds}
    run_concurrently(
        spark, feeds, lambda feed: unpack_archive(archives[feed], folders[feed])
    )
    return folders


def _stage_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    store = create_scratch_store(spark, "warehouse")
    layers.load_staging(store, _unpack_feeds(spark, data_dir, [feed]))
    store.commit()
    return store.read(tables.STAGING[feed])


def _build_warehouse(
    spark: SparkSession, data_dir: str, tables_to_build: Sequence[Table] = ()
) -> Store:
    """Create a store linked to the staging tables in ``data_dir`` and build the given tables."""
    store = create_scratch_store(spark, "warehouse")
    layers.link_staging(store, data_dir)
    layers.build_tables(store, tables_to_build)
    store.commit()
    return store


def _build_store_with_exports(spark: SparkSession, data_dir: str) -> Store:
    store = create_scratch_store(spark, "exports")
    model = (
        open_model(spark, data_dir)
        .sifting()
        .sharing(*tables.CLEAN.values(), keep=store.keep)
    )
    publishing.export_marts(model.sharing(tables.FACT_SALES, keep=store.keep), store)
    publishing.commit(store)
    return store
