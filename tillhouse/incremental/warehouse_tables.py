"""Incremental updates for the clean tables, the star schema and the customer mart."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import format_year_month
from tillhouse.incremental.deltas import Delta, IncrementalTable
from tillhouse.incremental.rewrites import apply_changes
from tillhouse.operators.constraints import (
    enforce_constraints,
    find_primary_key_violations,
)
from tillhouse.operators.joins import selective_semi_join
from tillhouse.operators.rows import keep_latest, diff_snapshots, union_all
from tillhouse.operators.sizing import is_large
from tillhouse.sources.store import Store, Table
from tillhouse.warehouse import marts, star, tables
from tillhouse.warehouse.model import TABLE_BUILDERS, SalesModel


def _define_record_table(table: Table) -> IncrementalTable:
    """Define a table at order or item grain whose changes depend only on the affected records."""

    def update(store: Store, delta: Delta) -> None:
        affected_partitions = apply_changes(store, table, delta.table_changes(table))
        violations = find_primary_key_violations(
            store.read(table, affected_partitions), table.key
        )
        enforce_constraints({f"{table.name} primary key": violations})

    return _define_incremental_table(table, update)


def _make_dimension_updater(
    table: Table,
    dimension: star.Dimension,
    get_changes: Callable[[Store, Delta], DataFrame],
    read_history: Callable[[Store, DataFrame], DataFrame],
) -> Callable[[Store, Delta], None]:
    """Return an updater that keeps the newer of each key's latest change and its stored row.

    A key's history is read only if its source row was deleted and the delivery has no occurrence
    at least as recent. The changes may include unchanged rows, provided they appear as inserts.
    """

    def get_latest_records(df: DataFrame) -> DataFrame:
        # For the same order or item, the precedence is insert, then delete, then the stored row.
        return keep_latest(df, [dimension.key], [*dimension.source, "sign"])

    def update(store: Store, delta: Delta) -> None:
        stored = store.read(table)
        changes = store.keep(
            get_latest_records(
                get_changes(store, delta).select(*stored.columns, "sign")
            )
        )
        current = store.keep(selective_semi_join(stored, changes.select(dimension.key)))
        latest = store.keep(
            get_latest_records(changes.unionByName(current, allowMissingColumns=True))
        )
        is_deleted = col("sign").eqNullSafe(-1)
        updated = dimension.mentions(latest.filter(~is_deleted))
        keys_to_recompute = store.keep(latest.filter(is_deleted).select(dimension.key))
        if not keys_to_recompute.isEmpty():
            updated = updated.union(
                dimension.latest(read_history(store, keys_to_recompute))
            )
        apply_changes(store, table, store.keep(diff_snapshots(current, updated)))

    return update


def _get_product_occurrences(model: SalesModel) -> DataFrame:
    return star.PRODUCTS.mentions(star.add_order_date(model.items, model.orders))


def _get_product_changes(store: Store, delta: Delta) -> DataFrame:
    """Get product changes, using a stored fact table to avoid cleaning and dating deletes again."""
    if tables.FACT_SALES not in store:
        return delta.changes(_get_product_occurrences)
    deleted_sales = delta.table_changes(tables.FACT_SALES).filter("sign < 0")
    deletes = deleted_sales.select(star.PRODUCTS.key, *star.PRODUCTS.source, "sign")
    inserts = _get_product_occurrences(delta.after).withColumn("sign", lit(1))
    return inserts.unionByName(deletes, allowMissingColumns=True)


def _read_customer_orders(store: Store, customers: DataFrame) -> DataFrame:
    return selective_semi_join(store.read(tables.CLEAN_ORDERS), customers)


def _read_dated_product_items(store: Store, products: DataFrame) -> DataFrame:
    items = store.keep(
        selective_semi_join(store.read(tables.CLEAN_ORDER_ITEMS), products)
    )
    orders = selective_semi_join(
        store.read(tables.CLEAN_ORDERS), items.select("order_id")
    )
    return star.add_order_date(items, orders)


def _build_dim_products(store: Store) -> DataFrame:
    """Build the product dimension, using a stored fact table to avoid a large item-order join."""
    model = SalesModel.from_store(store)
    if tables.FACT_SALES in store and is_large(model.items):
        return star.get_latest_products(model.items, model.fact)
    return model.derive(tables.DIM_PRODUCTS)


def _build_calendar(store: Store) -> DataFrame:
    """Build the date dimension from the first and last order partitions, which bound its range."""
    months = sorted(store.folders(tables.CLEAN_ORDERS))
    return star.dim_date(store.read(tables.CLEAN_ORDERS, months[:1] + months[-1:]))


def _update_calendar(store: Store, delta: Delta) -> None:
    store.replace(tables.DIM_DATE, _build_calendar(store))


def _update_customer_kpis(store: Store, delta: Delta) -> None:
    """Recompute KPIs for both the previous and current customers of changed orders or items.

    Monthly partitions before the earliest order of any affected customer are pruned.
    """
    changes = map(delta.table_changes, (tables.CLEAN_ORDERS, tables.FACT_SALES))
    customer_dates = union_all(df.select("customer_id", "order_date") for df in changes)
    customer_dates = store.keep(
        customer_dates.groupBy("customer_id").agg(
            F.min("order_date").alias("order_date")
        )
    )
    affected_ids = customer_dates.select("customer_id")
    current = store.keep(
        selective_semi_join(store.read(tables.CUSTOMER_KPIS), affected_ids)
    )
    dates = customer_dates.select("order_date").union(
        current.select("first_order_date")
    )
    if start_month := dates.select(format_year_month(F.min("order_date"))).first()[0]:
        fact, orders = (
            selective_semi_join(
                store.read(t, [m for m in store.folders(t) if m >= start_month]),
                affected_ids,
            )
            for t in (tables.FACT_SALES, tables.CLEAN_ORDERS)
        )
        updated = marts.customer_kpis(fact, orders, delta.rules)
        apply_changes(
            store, tables.CUSTOMER_KPIS, store.keep(diff_snapshots(current, updated))
        )


def _define_incremental_table(
    table: Table,
    update: Callable[[Store, Delta], None],
    *history_tables: Table,
    shortcut: Callable[[Store], DataFrame] | None = None,
) -> IncrementalTable:
    build = TABLE_BUILDERS[table]
    return IncrementalTable(
        table, build, update, history_tables, whole_orders=False, shortcut=shortcut
    )


_update_customers = _make_dimension_updater(
    tables.DIM_CUSTOMERS,
    star.CUSTOMERS,
    lambda store, delta: delta.table_changes(tables.CLEAN_ORDERS),
    _read_customer_orders,
)
_update_products = _make_dimension_updater(
    tables.DIM_PRODUCTS,
    star.PRODUCTS,
    _get_product_changes,
    _read_dated_product_items,
)

LIVE_TABLES = (
    _define_record_table(tables.CLEAN_ORDERS),
    _define_record_table(tables.CLEAN_ORDER_ITEMS),
    _define_record_table(tables.FACT_SALES),
    _define_incremental_table(
        tables.DIM_CUSTOMERS, _update_customers, tables.CLEAN_ORDERS
    ),
    _define_incremental_table(
        tables.DIM_PRODUCTS,
        _update_products,
        *tables.CLEAN.values(),
        shortcut=_build_dim_products,
    ),
    _define_incremental_table(
        tables.DIM_DATE, _update_calendar, tables.CLEAN_ORDERS, shortcut=_build_calendar
    ),
    _define_incremental_table(
        tables.CUSTOMER_KPIS,
        _update_customer_kpis,
        tables.CLEAN_ORDERS,
        tables.FACT_SALES,
    ),
)
