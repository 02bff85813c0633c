"""Build the warehouse layers: staging, clean tables and star schema.

Each step writes and validates its tables. Committing is left to the caller, so a layer that
violates a constraint is never published.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillhouse.feeds import FEEDS, Feed
from tillhouse.functions.numbers import TOTAL_TYPE
from tillhouse.operators import constraints
from tillhouse.operators.rows import union_all
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_feeds import read_feed
from tillhouse.sources.datasets import table_path
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.store import DEFAULT_PARTITION, Store, Table
from tillhouse.warehouse import tables
from tillhouse.warehouse.model import SalesModel
from tillhouse.warehouse.staging import replace_staged

LAYERS = {
    "staging": tuple(tables.STAGING.values()),
    "clean": tuple(tables.CLEAN.values()),
    "star": (*tables.DIMENSIONS, tables.FACT_SALES),
}

# Called with each table just before it is written; raising an exception aborts the job.
BeforeWriteHook = Callable[[Table], None]


def proceed(table: Table) -> None:
    """Do nothing; this is the default ``before_write`` hook."""


def load_staging(
    store: Store,
    feed_dirs: Mapping[Feed, str],
    rules: Rules = DEFAULT_RULES,
    before_write: BeforeWriteHook = proceed,
) -> None:
    """Reset the warehouse and load staging from each feed's CSV directory."""

    def load_feed(feed: Feed) -> None:
        before_write(tables.STAGING[feed])
        replace_staged(
            store, feed, read_feed(store.spark, feed_dirs[feed], feed, with_source=True)
        )

    _reset_store(store, rules)
    run_concurrently(store.spark, feed_dirs, load_feed)


def link_staging(
    store: Store,
    data_dir: str,
    feeds: Iterable[Feed] = FEEDS,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Reset the warehouse and register the staging tables in ``data_dir`` without copying them."""
    _reset_store(store, rules)
    for feed in feeds:
        source = Folder(store.spark, table_path(data_dir, feed.staging_table))
        store.register(
            tables.STAGING[feed],
            feed.staged_schema,
            {DEFAULT_PARTITION: source.absolute_path},
        )


def build_clean(store: Store, before_write: BeforeWriteHook = proceed) -> None:
    """Rebuild both clean tables and validate their keys and required columns."""
    build_tables(store, LAYERS["clean"], before_write)
    check_keys(store, "clean")


def build_star(store: Store, before_write: BeforeWriteHook = proceed) -> None:
    """Rebuild the three dimensions and the fact table, and validate primary and foreign keys."""
    build_tables(store, LAYERS["star"], before_write, shared=LAYERS["clean"])
    check_keys(store, "star")


def build_tables(
    store: Store,
    layer_tables: Iterable[Table],
    before_write: BeforeWriteHook = proceed,
    shared: Iterable[Table] = (),
) -> None:
    """Rebuild mutually independent tables concurrently from ``shared`` inputs."""
    model = SalesModel.from_store(store).sharing(*shared)

    def build_table(table: Table) -> None:
        before_write(table)
        store.replace(table, model.derive(table))

    run_concurrently(store.spark, layer_tables, build_table)


def check_keys(store: Store, *layers: str) -> None:
    """Raise if the named layers violate a primary key, not-null or foreign key constraint."""
    violations = _find_layer_violations(
        store, [table for layer in layers for table in LAYERS[layer]]
    )
    constraints.enforce_constraints(
        violations | (_find_foreign_key_violations(store) if "star" in layers else {})
    )


def compute_table_totals(store: Store) -> DataFrame:
    """Return each table's layer and row count, plus net revenue as the fact's control total."""

    def summarize_table(layer: str, table: Table) -> DataFrame:
        revenue = F.sum("net_revenue") if table == tables.FACT_SALES else lit(None)
        return store.read(table).select(
            lit(table.name).alias("table_name"),
            lit(layer).alias("layer"),
            count("*").alias("row_count"),
            revenue.cast(TOTAL_TYPE).alias("net_revenue"),
        )

    return union_all(
        summarize_table(layer, table)
        for layer, layer_tables in LAYERS.items()
        for table in layer_tables
    )


def _reset_store(store: Store, rules: Rules) -> None:
    """Clear the store except for withdrawn loads and the views' database, then record the rules."""
    store.clear(lasting_notes=("withdrawn", "database"))
    store.notes["rules"] = asdict(rules)


def _find_layer_violations(
    store: Store, layer_tables: Iterable[Table]
) -> dict[str, DataFrame]:
    violations = {}
    for table in layer_tables:
        df = store.read(table)
        violations[f"{table.name} primary key"] = (
            constraints.find_primary_key_violations(df, table.key)
        )
        for column in table.required:
            violations[f"{table.name} null {column}"] = (
                constraints.find_null_violations(df, column)
            )
    return violations


def _find_foreign_key_violations(store: Store) -> dict[str, DataFrame]:
    fact = store.read(tables.FACT_SALES)
    return {
        f"fact_sales keys missing from {dimension.name}": constraints.find_orphans(
            fact.select(*dimension.key).distinct(),
            store.read(dimension),
            *dimension.key,
        )
        for dimension in tables.DIMENSIONS
    }
