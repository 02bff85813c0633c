"""Incremental sales aggregates: each batch adds new record versions and subtracts replaced ones."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, explode, sequence

from tillhouse.functions.numbers import sum_money, sum_money_if, safe_divide
from tillhouse.incremental.deltas import Delta, IncrementalTable
from tillhouse.incremental.rewrites import add_to_totals
from tillhouse.operators.ranking import dense_rank
from tillhouse.operators.sizing import estimate_task_count
from tillhouse.reporting.measures import net_revenue
from tillhouse.sources.store import Store, Table
from tillhouse.warehouse.model import SalesModel
from tillhouse.warehouse.tables import CLEAN_ORDER_ITEMS, month_partition_expr

WINDOW_DAYS = 7

DAILY_TOTALS = Table(
    "daily_totals", key=("order_date",), partition_by="year(order_date)"
)
WINDOW_UNITS = Table(
    "window_units",
    key=("window_start", "product_id"),
    partition_by=month_partition_expr("window_start"),
)


def daily_totals(model: SalesModel) -> DataFrame:
    """Compute total and valid net revenue, and total and invalid order counts, per order date."""
    is_valid = col("is_valid_sale") == 1
    orders = net_revenue(model.lines, "order_date", "order_id", "is_valid_sale")
    return orders.groupBy("order_date").agg(
        sum_money("net_revenue").alias("net_revenue"),
        sum_money_if(is_valid, "net_revenue").alias("valid_net_revenue"),
        count("*").alias("total_orders"),
        count_if(~is_valid).alias("invalid_orders"),
    )


def window_units(model: SalesModel) -> DataFrame:
    """Sum units per product over seven-day sliding windows of load time, starting each midnight.

    Each line counts once, at the load time of the version retained by deduplication. Lines are
    pre-aggregated by day, so only the daily totals are exploded into their seven windows.
    """
    exploded = _explode_windows(_aggregate_daily_units(model.table(CLEAN_ORDER_ITEMS)))
    return exploded.groupBy(*WINDOW_UNITS.key).agg(F.sum("units").alias("units"))


def read_daily_kpis(store: Store) -> DataFrame:
    """Read the stored daily totals and add each day's average order value."""
    avg_order_value = safe_divide(col("net_revenue"), col("total_orders"))
    return store.read(DAILY_TOTALS).withColumn("average_ticket", avg_order_value)


def get_trending_products(store: Store, top_n: int = 5) -> DataFrame:
    """Return each stored window's products in the ``top_n`` dense ranks by units, ties included."""
    totals = store.read(WINDOW_UNITS)
    return dense_rank(totals, "units", "units_rank", by=["window_start"], top=top_n)


def _aggregate_daily_units(items: DataFrame) -> DataFrame:
    grouped = items.groupBy("product_id", col("loaded_at").cast("date").alias("day"))
    return grouped.agg(F.sum("quantity").alias("units"))


def _explode_windows(daily_units: DataFrame) -> DataFrame:
    window_starts = explode(sequence(date_sub("day", WINDOW_DAYS - 1), "day")).alias(
        "window_start"
    )
    return daily_units.select(window_starts, "product_id", "units")


def _update_daily_totals(store: Store, delta: Delta) -> None:
    before = daily_totals(delta.before)
    negated = {
        name: -col(name) for name in before.columns if name not in DAILY_TOTALS.key
    }
    increments = daily_totals(delta.after).union(before.withColumns(negated))
    add_to_totals(store, DAILY_TOTALS, increments, count="total_orders")


def _update_window_units(store: Store, delta: Delta) -> None:
    """Update the window totals, netting old and new versions per day before exploding into windows.

    Repartitioning by product first lets the increments be summed without another shuffle.
    """
    before, after = (
        model.table(CLEAN_ORDER_ITEMS) for model in (delta.before, delta.after)
    )
    net_units = _aggregate_daily_units(
        after.union(before.withColumn("quantity", -col("quantity")))
    )
    daily_changes = store.keep(net_units.filter("units != 0"))
    increments = _explode_windows(
        daily_changes.repartition(
            estimate_task_count(daily_changes.count()), "product_id"
        )
    )
    add_to_totals(store, WINDOW_UNITS, increments, count="units")


INCREMENTAL_TABLES = (
    IncrementalTable(DAILY_TOTALS, daily_totals, _update_daily_totals),
    IncrementalTable(WINDOW_UNITS, window_units, _update_window_units),
)
