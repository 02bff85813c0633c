"""Resumable full rebuild of the warehouse from the two CSV feeds.

Each completed layer is saved to a draft together with its completion marker, and only the last step
commits. If the job stops for any reason, readers still see the last committed warehouse, and a
restart never sees a partially built layer.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.feeds import ORDER_ITEMS, ORDERS
from tillhouse.plans import layers, publishing
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.sources.store import Store, Table
from tillhouse.warehouse import tables
from tillhouse.warehouse.model import SalesModel

log = logging.getLogger(__name__)


class RebuildStopped(RuntimeError):
    """Raised when a rebuild stops on request in ``layer``, before writing ``table``."""

    def __init__(self, layer: str, table: str):
        super().__init__(f"stopped in the {layer} layer before {table}")
        self.layer, self.table = layer, table


def rebuild(
    spark: SparkSession,
    orders_folder: str,
    items_folder: str,
    target: str,
    *,
    rules: Rules = DEFAULT_RULES,
    resume: bool = False,
    should_stop: Callable[[Table], bool] = lambda table: False,
) -> DataFrame:
    """Overwrite every layer in ``target``, publish and export the marts, and report on each table.

    With ``resume``, layers that an earlier run completed from the same folders and rules are
    reused. ``should_stop`` is called before each table, e.g. to respect a maintenance window.
    """
    store = Store(spark, target)
    sources = [str(orders_folder), str(items_folder)]
    store.resume_draft()
    reused_layers = _get_finished_layers(store, sources, rules) if resume else []

    def before_write(table: Table) -> None:
        if should_stop(table):
            layer = next(
                name for name, members in layers.LAYERS.items() if table in members
            )
            raise RebuildStopped(layer, table.name)

    folders = {ORDERS: sources[0], ORDER_ITEMS: sources[1]}
    steps = {
        "staging": lambda: layers.load_staging(store, folders, rules, before_write),
        "clean": lambda: layers.build_clean(store, before_write),
        "star": lambda: layers.build_star(store, before_write),
        "marts": lambda: _build_marts(store),
    }
    finished_layers = list(reused_layers)
    _save_progress(store, sources, finished_layers)
    for layer, step in steps.items():
        if layer not in reused_layers:
            step()
            finished_layers.append(layer)
            _save_progress(store, sources, finished_layers)
        log.info(
            "%s the %s layer", "Kept" if layer in reused_layers else "Built", layer
        )
    publishing.commit(store)
    publishing.publish_views(SalesModel.from_store(store))
    report = _build_report(store, reused_layers)
    for row in report.take(sum(map(len, layers.LAYERS.values()))):
        log.info("%s layer: %s has %d rows", row.layer, row.table_name, row.row_count)
    return report


def _build_marts(store: Store) -> None:
    layers.build_tables(store, [tables.CUSTOMER_KPIS])
    publishing.export_marts(SalesModel.from_store(store), store)


def _get_finished_layers(store: Store, sources: list[str], rules: Rules) -> list[str]:
    progress = store.notes.get("rebuild", {})
    is_same_job = (
        progress.get("sources") == sources
        and SalesModel.from_store(store).rules == rules
    )
    return list(progress["finished"]) if is_same_job else []


def _save_progress(
    store: Store, sources: list[str], finished_layers: list[str]
) -> None:
    store.notes["rebuild"] = {"sources": sources, "finished": finished_layers}
    store.save_draft()


def _build_report(store: Store, reused_layers: list[str]) -> DataFrame:
    is_reused = col("layer").isin(reused_layers).alias("reused")
    totals = layers.compute_table_totals(store)
    return totals.select("table_name", "layer", "row_count", is_reused, "net_revenue")
