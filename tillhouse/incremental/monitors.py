"""Incremental feed monitoring: daily load metrics, and alerts for late or missing orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    trim,
    when,
)

from tillhouse.feeds import ORDER_ITEMS, ORDERS, union_feeds
from tillhouse.incremental.deltas import Delta, IncrementalTable
from tillhouse.incremental.rewrites import apply_changes
from tillhouse.operators.joins import skew_join
from tillhouse.operators.rows import drop_missing_keys
from tillhouse.sources.store import Store, Table
from tillhouse.warehouse.cleaning import filter_keyed_versions
from tillhouse.warehouse.model import SalesModel
from tillhouse.warehouse.tables import month_partition_expr

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"

LOAD_METRICS = Table("load_figures", key=("feed", "load_date"))
LINE_ALERTS = Table(
    "line_alerts",
    key=("order_item_id", "order_id", "loaded_at"),
    partition_by=month_partition_expr("loaded_at"),
)


def load_figures(model: SalesModel) -> DataFrame:
    """Count loads, rows, missing keys, distinct keys and duplicates per feed and load date."""
    return _aggregate_load_metrics(_get_staged_keys(model))


def line_alerts(model: SalesModel) -> DataFrame:
    """Return an alert for each load of a line whose order is missing or came over a day later."""
    return _detect_alerts(_get_line_loads(model), _get_order_loads(model))


def _update_load_metrics(store: Store, delta: Delta) -> None:
    """Recompute the metrics for the load dates in the batch.

    The number of dates is bounded by the calendar, so they are safe to collect. Staged files are
    roughly ordered by load time, so the lower bound on ``loaded_at`` prunes most of them.
    """
    batch_dates = (
        _get_staged_keys(SalesModel(delta.delivery.get)).select("load_date").distinct()
    )
    if days := [day for (day,) in batch_dates.collect()]:
        date_literals = ", ".join(f"DATE '{day}'" for day in days)
        is_affected = expr(f"load_date IN ({date_literals})")
        pruning_filter = col("loaded_at") >= lit(min(days)).cast("timestamp_ntz")
        recomputed = _aggregate_load_metrics(
            _get_staged_keys(SalesModel.from_store(store)).filter(
                pruning_filter & is_affected
            )
        )
        store.replace(
            LOAD_METRICS,
            store.read(LOAD_METRICS).filter(~is_affected).union(recomputed),
        )


def _update_line_alerts(store: Store, delta: Delta) -> None:
    apply_changes(store, LINE_ALERTS, store.keep(delta.changes(line_alerts)))


def _get_staged_keys(model: SalesModel) -> DataFrame:
    """Return each staged row's feed, load time and date, and trimmed ``key`` (null if blank)."""
    keys = union_feeds(
        lambda feed: model.staged(feed).selectExpr(
            f"nullif(trim({feed.key}), '') key", "loaded_at"
        )
    )
    return keys.withColumn("load_date", col("loaded_at").cast("date"))


def _aggregate_load_metrics(keys: DataFrame) -> DataFrame:
    return keys.groupBy("feed", "load_date").agg(
        count_distinct("loaded_at").alias("loads"),
        count("*").alias("staged_rows"),
        count_if(isnull("key")).alias("missing_key_rows"),
        count_distinct("key").alias("distinct_keys"),
        (count("key") - count_distinct("key")).alias("repeated_rows"),
    )


def _get_line_loads(model: SalesModel) -> DataFrame:
    lines = filter_keyed_versions(model.staged(ORDER_ITEMS), ORDER_ITEMS)
    trimmed = lines.withColumn("order_id", trim("order_id"))
    return drop_missing_keys(trimmed, "order_id").select(*LINE_ALERTS.key)


def _get_order_loads(model: SalesModel) -> DataFrame:
    return filter_keyed_versions(model.staged(ORDERS), ORDERS).select(
        "order_id", "loaded_at"
    )


def _detect_alerts(lines: DataFrame, orders: DataFrame) -> DataFrame:
    first_loads = orders.groupBy("order_id").agg(
        F.min("loaded_at").alias("order_loaded_at")
    )
    is_late = col("order_loaded_at") > col("loaded_at") + expr(LATE_ARRIVAL_THRESHOLD)
    alert = when(isnull("order_loaded_at"), "missing").when(is_late, "late")
    joined = skew_join(lines.distinct(), first_loads, "order_id", how="left")
    return joined.withColumn("alert", alert).dropna(subset="alert")


LIVE_TABLES = (
    IncrementalTable(LOAD_METRICS, load_figures, _update_load_metrics),
    IncrementalTable(LINE_ALERTS, line_alerts, _update_line_alerts),
)
