"""A Parquet table store with atomic manifest commits (write-audit-publish).

Overwriting a Parquet folder in place is not atomic: a job that fails midway loses rows. Instead,
every write goes to a new folder, and a small manifest lists the folders of each table. A job writes
and validates its output, then commits one manifest for all its tables. Until then, readers and
restarted jobs see the previous state. A store supports only one writer at a time.
"""

import copy
import json
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillhouse.operators.sizing import is_large
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.scratch import COMPRESSION, Workspace, scratch_folder

# The only partition of a table without ``partition_by``.
DEFAULT_PARTITION = "all"
# Replaces the store root in manifest paths, so that the store can be moved or opened by any path.
RELATIVE_PREFIX = "./"


@dataclass(frozen=True)
class Table:
    """A stored table's constraints and file layout.

    ``partition_by`` is a low-cardinality SQL expression with simple values, such as a month.
    ``sort_by`` orders each file, and ``lookup_columns`` get Bloom filters, so that lookups skip
    most row groups. ``lineage`` columns are used only by merges and are hidden from readers.
    """

    name: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    lookup_columns: tuple[str, ...] = ()
    lineage: tuple[str, ...] = ()


class Store:
    """The latest committed tables under a root path, plus this instance's uncommitted writes.

    ``notes`` is JSON metadata that is committed together with the tables; jobs use it to record
    their progress.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        latest = self._folder.last("manifests/*.json")
        self._manifest = json.loads(self._folder.read_text(latest)) if latest else {}
        self._work = Workspace(spark, f"{self.root}/work")
        self._start_from(self._manifest)

    @property
    def version(self) -> int:
        """The latest manifest version, or 0 if there is no manifest."""
        return self._manifest.get("version", 0)

    def __contains__(self, table: Table) -> bool:
        return table.name in self._tables

    def table_names(self) -> list[str]:
        """Return the names of all tables in the store."""
        return list(self._tables)

    def folders(self, table: Table) -> dict[str, str]:
        """Return the path of each partition, or an empty dict if the table does not exist."""
        manifest_paths = self._tables[table.name]["folders"] if table in self else {}
        return _rebase_paths(manifest_paths, RELATIVE_PREFIX, f"{self.root}/")

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        if table not in self:
            raise LookupError(f"{self.root} holds no table {table.name}")
        schema = StructType.fromJson(self._tables[table.name]["schema"])
        folders = self.folders(table)
        selected = (
            folders.keys() if partitions is None else folders.keys() & set(partitions)
        )
        return self.read_paths(schema, [folders[name] for name in sorted(selected)])

    def read_paths(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        """Read zero or more Parquet folders or files with the given schema."""
        rows = self.spark.read.schema(schema).parquet(*paths)
        # limit(0) marks the relation as empty, so the optimizer can prune dependent joins.
        return rows if paths else rows.limit(0)

    def snapshot(self) -> "Store":
        """Return a snapshot for reading that includes uncommitted writes but not later changes."""
        store_copy = copy.copy(self)
        store_copy._start_from(self._state())
        return store_copy

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the entire table with the given rows."""
        self.register(table, rows.schema, self._write(table, rows))

    def replace_partitions(
        self, table: Table, rows: DataFrame, partitions: set[str]
    ) -> None:
        """Overwrite the given partitions without rewriting the others."""
        retained_folders = self._folders_except(table, partitions)
        self.register(table, rows.schema, retained_folders | self._write(table, rows))

    def add_partition(
        self,
        table: Table,
        schema: StructType,
        partition: str,
        folder: str,
        replaces: Collection[str] = (),
    ) -> None:
        """Register an existing folder as a partition of a table without ``partition_by``."""
        self.register(
            table, schema, self._folders_except(table, replaces) | {partition: folder}
        )

    def register(
        self, table: Table, schema: StructType, folders: dict[str, str]
    ) -> None:
        """Register existing folders as the table's partitions without copying data."""
        manifest_paths = _rebase_paths(folders, f"{self.root}/", RELATIVE_PREFIX)
        self._tables[table.name] = {
            "schema": schema.jsonValue(),
            "folders": manifest_paths,
        }

    def clear(self, lasting_notes: Collection[str] = ()) -> None:
        """Drop all tables and any notes not in ``lasting_notes``; keep files for active readers."""
        self._tables = {}
        self.notes = {
            name: note for name, note in self.notes.items() if name in lasting_notes
        }

    def new_folder(self, name: str) -> str:
        """Return a unique output path for a single write."""
        return f"{self.root}/data/{name}/{uuid4().hex}"

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize an intermediate result, which is deleted on the next commit or draft save."""
        return self._work.keep(rows)

    def commit(self) -> None:
        """Publish all writes and notes atomically; fail if another job committed concurrently."""
        self._write_manifest(self._state())

    def save_draft(self) -> None:
        """Persist all writes and notes as a draft; readers continue to see the last commit."""
        self._write_manifest(self._manifest | {"draft": self._state()})

    def resume_draft(self) -> None:
        """Restore the saved draft, or the last commit if the draft is missing or superseded."""
        self._start_from(self._manifest.get("draft", self._manifest))

    def install(self, table: Table, target_path: str) -> None:
        """Move a committed, unpartitioned table to a fixed path under the root, if not yet moved.

        Any existing data at that path is moved aside and becomes an obsolete folder.
        """
        source_path = self._tables[table.name]["folders"][
            DEFAULT_PARTITION
        ].removeprefix(RELATIVE_PREFIX)
        if source_path in self._folder:
            if target_path in self._folder:
                self._folder.move(target_path, f"data/{table.name}/{uuid4().hex}")
            self._folder.create_folder(target_path.rpartition("/")[0])
            self._folder.move(source_path, target_path)

    def obsolete_folders(self) -> list[str]:
        """List data folders that no table references. Deleting them is left to a retention job."""
        states = self._state(), self._manifest, self._manifest.get("draft", {})
        referenced = {
            segment
            for state in states
            for table in state.get("tables", {}).values()
            for folder in table["folders"].values()
            for segment in folder.split("/")
        }
        paths = self._folder.glob("data/*/*")
        return [
            f"{self.root}/{path}"
            for path in paths
            if path.split("/")[-1] not in referenced
        ]

    def _state(self) -> dict:
        return {"notes": copy.deepcopy(self.notes), "tables": dict(self._tables)}

    def _start_from(self, state: dict) -> None:
        self.notes: dict = copy.deepcopy(state.get("notes", {}))
        self._tables: dict = dict(state.get("tables", {}))

    def _write_manifest(self, contents: dict) -> None:
        manifest = contents | {"version": self.version + 1}
        self._folder.create_text(
            f"manifests/{self.version + 1:012d}.json", json.dumps(manifest)
        )
        self._manifest = manifest
        self._work.release()

    def _folders_except(
        self, table: Table, partitions: Collection[str]
    ) -> dict[str, str]:
        return {
            name: path
            for name, path in self.folders(table).items()
            if name not in partitions
        }

    def _write(self, table: Table, rows: DataFrame) -> dict[str, str]:
        folder = self.new_folder(table.name)
        if table.partition_by is None:
            rows.write.parquet(folder, compression=COMPRESSION)
            return {DEFAULT_PARTITION: folder}
        bloom_options = {
            f"parquet.bloom.filter.enabled#{name}": "true"
            for name in table.lookup_columns
        }
        partitioned = rows.withColumn("part", expr(table.partition_by))
        # Rebalance small tables to reduce the file count; write large tables without a shuffle.
        if not is_large(rows):
            # Unlike a repartition, a rebalance splits a skewed partition across tasks.
            partitioned = partitioned.hint("rebalance", "part")
        (
            partitioned.sortWithinPartitions("part", *table.sort_by)
            .write.options(**bloom_options)
            .option("parquet.bloom.filter.adaptive.enabled", "true")
            .parquet(folder, partitionBy="part", compression=COMPRESSION)
        )
        partition_folders = Folder(self.spark, folder).glob("part=*")
        return {
            name.removeprefix("part="): f"{folder}/{name}" for name in partition_folders
        }


def create_scratch_store(spark: SparkSession, purpose: str) -> Store:
    """Create an empty store in the shared scratch space."""
    return Store(spark, scratch_folder(spark, purpose))


def _rebase_paths(
    folders: dict[str, str], old_prefix: str, new_prefix: str
) -> dict[str, str]:
    return {
        name: (
            new_prefix + path.removeprefix(old_prefix)
            if path.startswith(old_prefix)
            else path
        )
        for name, path in folders.items()
    }
