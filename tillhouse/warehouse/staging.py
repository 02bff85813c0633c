"""Staging tables that hold every ingested row in an LSM-style layout for lookup by id.

Each delivery is written to its own folder. Once enough accumulate they are compacted into a sorted
run, and enough runs at one level are compacted into a run at the next. Runs are sorted by order id,
and order line runs have a second copy sorted by line id. A lookup therefore reads only the
uncompacted deliveries and the matching id ranges of each run, however long the history is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, trim
from pyspark.sql.types import StructType

from tillhouse.feeds import FEEDS, ORDER_ITEMS, Feed
from tillhouse.operators.joins import selective_semi_join, semi_join, anti_join
from tillhouse.operators.sizing import is_large
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_feeds import SOURCE_FILE
from tillhouse.sources.sorted_files import read_by_id_ranges, write_sorted
from tillhouse.sources.store import COMPRESSION, DEFAULT_PARTITION, Store, Table
from tillhouse.warehouse.tables import STAGED_FILES, STAGED_LINES_BY_ID, STAGING

# Number of deliveries, or runs at one level, that triggers compaction into a single sorted run.
COMPACTION_FAN_IN = 16
_RUN_PREFIX = "run of level"


class StagingSnapshot:
    """A point-in-time view of a store's staged rows, unaffected by later writes."""

    def __init__(self, store: Store):
        self.feeds = [feed for feed in FEEDS if STAGING[feed] in store]
        self._store = store.snapshot()
        self._withdrawn = lit(False)
        for period in store.notes.get("withdrawn", []):
            self._withdrawn |= loaded_between(*period)

    def rows(self, feed: Feed, partitions: Sequence[str] | None = None) -> DataFrame:
        """Return the feed's staged rows, excluding withdrawn loads."""
        return self._store.read(STAGING[feed], partitions).filter(~self._withdrawn)

    def withdrawn_rows(self, feed: Feed) -> DataFrame:
        """Return the feed's rows from withdrawn loads, which are retained only for auditing."""
        return self._store.read(STAGING[feed]).filter(self._withdrawn)

    def lookup(self, feed: Feed, ids: DataFrame) -> DataFrame:
        """Return rows whose trimmed ``order_id`` or ``order_item_id`` appears in ``ids``.

        The single column of ``ids`` is the lookup key. ``ids`` is read several times, so it
        should be materialised.
        """
        (key_column,) = ids.columns
        folders = self._store.folders(STAGING[feed])
        index_folders = (
            folders
            if key_column == "order_id"
            else self._store.folders(STAGED_LINES_BY_ID)
        )
        runs = [name for name in folders if name.startswith(_RUN_PREFIX)]
        candidates = read_by_id_ranges(
            map(index_folders.get, runs), feed.staged_schema, ids
        ).filter(~self._withdrawn)
        rows = candidates.union(
            self.rows(feed, [name for name in folders if name not in runs])
        )
        return selective_semi_join(
            rows.withColumn("_id", trim(key_column)), ids.toDF("_id")
        ).drop("_id")


def loaded_between(start: str, end: str) -> Column:
    """Check whether ``loaded_at`` is in ``[start, end)``, given as timezone-naive ISO strings."""
    start_ts, end_ts = (lit(bound).cast("timestamp_ntz") for bound in (start, end))
    return (col("loaded_at") >= start_ts) & (col("loaded_at") < end_ts)


def replace_staged(store: Store, feed: Feed, rows: DataFrame) -> None:
    """Write the rows as the feed's entire staging table. The store must be empty."""
    rows = store.keep(rows)
    _write_run(store, feed, rows, rows.select(SOURCE_FILE), f"{_RUN_PREFIX} top", [])


def append_staged(store: Store, feed: Feed, rows: DataFrame) -> DataFrame:
    """Stage a delivery, skipping already ingested files, and return its non-withdrawn rows."""
    if STAGING[feed] not in store:
        raise LookupError(f"{store.root} holds no table {feed.staging_table}")
    compact_staged(store, feed)
    partition = f"delivery {store.version}"
    folder = store.new_folder(feed.staging_table)
    if SOURCE_FILE in rows.columns:
        ingested_files = _read_source_files(
            store, feed, list(store.folders(STAGING[feed]))
        )
        _write_ledger(store, feed, rows.select(SOURCE_FILE), partition)
        # Filter to this delivery's files to avoid broadcasting the whole ledger on every batch.
        ingested_files = semi_join(
            ingested_files, store.read(STAGED_FILES[feed], [partition])
        )
        rows = anti_join(rows, ingested_files).select(
            *feed.staged_schema.names, SOURCE_FILE
        )
    else:
        rows = rows.select(feed.staged_schema.names)
    rows.write.parquet(folder, compression=COMPRESSION)
    store.add_partition(STAGING[feed], feed.staged_schema, partition, folder)
    return StagingSnapshot(store).rows(feed, [partition])


def index_staged(store: Store, feed: Feed) -> None:
    """Index a feed for lookups. A large bulk-loaded table is sorted within each file only."""
    rows = store.read(STAGING[feed], [DEFAULT_PARTITION])
    if DEFAULT_PARTITION in store.folders(STAGING[feed]) and is_large(rows):
        source_files = _read_source_files(store, feed, [DEFAULT_PARTITION])
        run_name = f"{_RUN_PREFIX} top up to {store.version}"
        _write_run(
            store,
            feed,
            rows,
            source_files,
            run_name,
            [DEFAULT_PARTITION],
            across_files=False,
        )
    compact_staged(store, feed)


def compact_staged(store: Store, feed: Feed) -> None:
    """Compact any bulk-loaded partition, and accumulated deliveries and runs, into sorted runs."""

    def compact_if_needed(prefix: str, min_partitions: int, level: int | str) -> bool:
        partitions = [
            name for name in store.folders(STAGING[feed]) if name.startswith(prefix)
        ]
        if len(partitions) >= min_partitions:
            rows = store.read(STAGING[feed], partitions)
            source_files = _read_source_files(store, feed, partitions)
            _write_run(
                store,
                feed,
                rows,
                source_files,
                f"{_RUN_PREFIX} {level} up to {store.version}",
                partitions,
            )
        return len(partitions) >= min_partitions

    compact_if_needed(DEFAULT_PARTITION, 1, "top")
    prefix, level = "delivery", 1
    while compact_if_needed(prefix, COMPACTION_FAN_IN, level):
        prefix, level = f"{_RUN_PREFIX} {level} ", level + 1


def _write_run(
    store: Store,
    feed: Feed,
    rows: DataFrame,
    source_files: DataFrame,
    run_name: str,
    replaced_partitions: list[str],
    across_files: bool = True,
) -> None:
    """Write the sorted copies of a run and its source file ledger."""
    rows = rows.select(feed.staged_schema.names)
    sort_keys = {STAGING[feed]: "order_id", STAGED_FILES[feed]: None}
    if feed is ORDER_ITEMS:
        sort_keys[STAGED_LINES_BY_ID] = feed.key

    def write_table(table: Table) -> None:
        if sort_keys[table]:
            folder = store.new_folder(table.name)
            write_sorted(rows, sort_keys[table], folder, across_files)
            store.add_partition(
                table, feed.staged_schema, run_name, folder, replaced_partitions
            )
        else:
            _write_ledger(store, feed, source_files, run_name, replaced_partitions)

    run_concurrently(store.spark, sort_keys, write_table)


def _write_ledger(
    store: Store,
    feed: Feed,
    source_files: DataFrame,
    partition: str,
    replaced_partitions: Sequence[str] = (),
) -> None:
    """Record a partition's distinct source files, so listing them needs no scan of its rows."""
    folder = store.new_folder(STAGED_FILES[feed].name)
    source_files.dropna().distinct().write.parquet(folder)
    store.add_partition(
        STAGED_FILES[feed], source_files.schema, partition, folder, replaced_partitions
    )


def _read_source_files(store: Store, feed: Feed, partitions: list[str]) -> DataFrame:
    """Read each partition's source files from its ledger, falling back to its staged rows."""
    folders = store.folders(STAGING[feed]) | store.folders(STAGED_FILES[feed])
    # Skip a bulk-loaded table with no source file column, as scanning it would return only nulls.
    if (
        DEFAULT_PARTITION in partitions
        and SOURCE_FILE not in store.read(STAGING[feed], []).columns
    ):
        partitions = [name for name in partitions if name != DEFAULT_PARTITION]
    schema = StructType().add(SOURCE_FILE, "long")
    return store.read_paths(schema, [folders[name] for name in partitions])
