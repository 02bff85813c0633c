"""Merge a batch into a store.

All tables change in one atomic commit. A merge that fails before committing has no effect and can
be retried. The result does not depend on how rows are split into batches or on batch order.
"""

import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame

from tillhouse.feeds import FEEDS, Feed
from tillhouse.incremental import figures, monitors, warehouse_tables
from tillhouse.incremental.deltas import Delta
from tillhouse.operators.sizing import small_scans
from tillhouse.plans import publishing
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Store, Table
from tillhouse.warehouse.model import SalesModel
from tillhouse.warehouse.staging import StagingSnapshot, append_staged, index_staged
from tillhouse.warehouse.tables import CLEAN, FACT_SALES, STAGING

log = logging.getLogger(__name__)

LIVE_TABLES = {
    spec.table: spec
    for spec in (
        *warehouse_tables.LIVE_TABLES,
        *figures.INCREMENTAL_TABLES,
        *monitors.LIVE_TABLES,
    )
}


def add_incremental_tables(
    store: Store, tables: Iterable[Table], feeds: Iterable[Feed] = FEEDS
) -> None:
    """Prepare a store for merges: sort its staging tables and build any missing requested tables.

    Their ``history`` dependencies are built as well. Later merges keep all of them up to date.
    """
    for feed in feeds:
        if STAGING[feed] not in store:
            store.register(STAGING[feed], feed.staged_schema, {})
    has_staged_data = any(store.folders(table) for table in STAGING.values())

    def build_table(table: Table) -> None:
        spec = LIVE_TABLES[table]
        df = (
            spec.shortcut(store)
            if spec.shortcut
            else spec.build(SalesModel.from_store(store))
        )
        if has_staged_data:
            store.replace(table, df)
        else:
            store.register(table, df.schema, {})

    required_tables = {
        table
        for requested in tables
        for table in (requested, *LIVE_TABLES[requested].history)
    }
    with small_scans(store.spark):
        run_concurrently(store.spark, feeds, lambda feed: index_staged(store, feed))
        for layer in (CLEAN.values(), [FACT_SALES], required_tables):
            run_concurrently(
                store.spark,
                [t for t in layer if t in required_tables and t not in store],
                build_table,
            )
    store.commit()


def merge_delivery(
    store: Store,
    name: str,
    delivery: Mapping[Feed, DataFrame],
    sequence: int = 0,
    before_commit: Callable[[Store], None] = lambda store: None,
) -> bool:
    """Append a batch to staging, update every incremental table in the store, and commit.

    The store permanently records the highest ``sequence`` merged under each ``name``; streams use
    it to number their micro-batches. A batch at or below that high-water mark is skipped, and False
    is returned. Merging the same rows under another name leaves the clean tables unchanged.
    """
    merged_sequences = store.notes.get("merged", {})
    if sequence <= merged_sequences.get(name, -1):
        log.warning("Skipping delivery %s, which is merged already", name)
        publishing.sync_exports_and_views(store)
        return False

    snapshot = StagingSnapshot(store)
    staged = {feed: snapshot.rows(feed, partitions=[]) for feed in snapshot.feeds}
    appended = run_concurrently(
        store.spark, delivery, lambda feed: append_staged(store, feed, delivery[feed])
    )
    staged |= dict(zip(delivery, appended))
    whole_orders = any(
        spec.whole_orders for table, spec in LIVE_TABLES.items() if table in store
    )
    update_incremental_tables(
        store, Delta(store, snapshot, staged, whole_orders=whole_orders)
    )
    store.notes["merged"] = merged_sequences | {name: sequence}
    before_commit(store)
    publishing.commit(store)
    return True


def update_incremental_tables(store: Store, delta: Delta) -> None:
    """Apply a staging delta to every incremental table in the store, without committing."""
    stored_specs = [spec for table, spec in LIVE_TABLES.items() if table in store]
    with small_scans(store.spark):
        for has_dependencies in (False, True):
            ready_specs = [
                spec for spec in stored_specs if bool(spec.history) == has_dependencies
            ]
            run_concurrently(
                store.spark, ready_specs, lambda spec: spec.update(store, delta)
            )
