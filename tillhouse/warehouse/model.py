"""A single interface to all warehouse layers that reads stored tables and derives the rest."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import ORDER_ITEMS, ORDERS, Feed
from tillhouse.operators.sizing import is_large
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.sources.datasets import read_staged
from tillhouse.sources.scratch import materialize, materialize_all
from tillhouse.sources.store import Store, Table
from tillhouse.warehouse import cleaning, marts, star, tables
from tillhouse.warehouse.staging import StagingSnapshot


def _get_latest_products(model: "SalesModel") -> DataFrame:
    dated_items = star.add_order_date(model.items, model.orders)
    if model.sifted and is_large(model.items):
        return star.get_latest_products(model.items, dated_items)
    return star.PRODUCTS.latest(dated_items)


# Functions that derive each table from its upstream layers, in build order.
TABLE_BUILDERS: dict[Table, Callable[["SalesModel"], DataFrame]] = {
    tables.CLEAN_ORDERS: lambda m: cleaning.clean_orders(
        m.staged(ORDERS), m.rules, sifted=m.sifted
    ),
    tables.CLEAN_ORDER_ITEMS: lambda m: cleaning.clean_order_items(
        m.staged(ORDER_ITEMS), m.rules, keep_load_time=True, sifted=m.sifted
    ),
    tables.DIM_CUSTOMERS: lambda m: star.CUSTOMERS.latest(m.orders),
    tables.DIM_PRODUCTS: _get_latest_products,
    tables.DIM_DATE: lambda m: star.dim_date(m.orders),
    tables.FACT_SALES: lambda m: star.fact_sales(m.items, m.orders),
    tables.CUSTOMER_KPIS: lambda m: marts.customer_kpis(m.fact, m.orders, m.rules),
}


class SalesModel:
    """Lazy DataFrames for every layer downstream of the two staged feeds.

    ``staged`` returns a feed's raw rows and is called only for the feeds that are needed.
    ``stored`` returns a materialised table, or None if the table must be derived.
    With ``sifted`` enabled, deduplication shuffles only the records with duplicate keys.
    """

    def __init__(
        self,
        staged: Callable[[Feed], DataFrame],
        rules: Rules = DEFAULT_RULES,
        stored: Callable[[Table], DataFrame | None] = lambda table: None,
        sifted: bool = False,
    ):
        self.staged = staged
        self.rules = rules
        self.sifted = sifted
        self._stored = stored

    @classmethod
    def from_store(cls, store: Store) -> "SalesModel":
        """Create a model from a stored warehouse, using the rules it was built with."""
        return cls(
            staged=lambda feed: StagingSnapshot(store).rows(feed),
            rules=Rules.from_dict(store.notes.get("rules", {})),
            stored=lambda table: store.read(table) if table in store else None,
            sifted=True,
        )

    def sifting(self) -> "SalesModel":
        """Return a copy with ``sifted`` enabled, for jobs that store the tables they derive."""
        return SalesModel(self.staged, self.rules, self._stored, sifted=True)

    def sharing(
        self,
        *shared_tables: Table,
        keep: Callable[[DataFrame], DataFrame] = materialize,
    ) -> "SalesModel":
        """Return a copy with the given tables materialised once, for jobs that read them often."""
        missing = {
            table: self.derive(table)
            for table in shared_tables
            if self._stored(table) is None
        }
        materialized = materialize_all(missing, keep)
        return SalesModel(
            self.staged,
            self.rules,
            lambda t: materialized.get(t, self._stored(t)),
            self.sifted,
        )

    def derive(self, table: Table) -> DataFrame:
        """Compute a table from its upstream layers, even if it is stored."""
        return TABLE_BUILDERS[table](self)

    def table(self, table: Table) -> DataFrame:
        """Read a table if it is stored, and derive it otherwise."""
        stored = self._stored(table)
        return self.derive(table) if stored is None else stored

    @cached_property
    def orders(self) -> DataFrame:
        """The clean orders."""
        return self.table(tables.CLEAN_ORDERS)

    @cached_property
    def items(self) -> DataFrame:
        """The clean order lines, including those with no matching order."""
        return self._shown(tables.CLEAN_ORDER_ITEMS)

    @cached_property
    def customers(self) -> DataFrame:
        """The customer dimension."""
        return self._shown(tables.DIM_CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension. Uses a stored fact table to avoid rejoining lines to orders."""
        if self._stored(tables.DIM_PRODUCTS) is None:
            if (fact := self._stored(tables.FACT_SALES)) is not None:
                return star.get_latest_products(self.items, fact).drop(
                    *star.PRODUCTS.source
                )
        return self._shown(tables.DIM_PRODUCTS)

    @cached_property
    def calendar(self) -> DataFrame:
        """The date dimension."""
        return self.table(tables.DIM_DATE)

    @cached_property
    def fact(self) -> DataFrame:
        """The sales fact table."""
        return self.table(tables.FACT_SALES)

    @cached_property
    def lines(self) -> DataFrame:
        """The sales fact table with the ``is_valid_sale`` flag."""
        return marts.flag_valid_sale(self.fact, self.rules)

    @cached_property
    def valid_lines(self) -> DataFrame:
        """The fact rows whose order was neither cancelled nor returned."""
        return self.lines.filter("is_valid_sale = 1")

    @cached_property
    def sales(self) -> DataFrame:
        """The line-level mart."""
        return marts.sales_analysis(
            self.fact, self.customers, self.products, self.rules
        )

    @cached_property
    def customer_kpis(self) -> DataFrame:
        """The customer-level mart."""
        return self.table(tables.CUSTOMER_KPIS)

    def _shown(self, table: Table) -> DataFrame:
        return self.table(table).drop(*table.lineage)


def open_model(spark: SparkSession, data_dir: str) -> SalesModel:
    """Open a model over a folder containing either a built warehouse or the two staging tables."""
    store = Store(spark, data_dir)
    if store.version:
        return SalesModel.from_store(store)
    return SalesModel(lambda feed: read_staged(spark, data_dir, feed))
