"""Publish the warehouse as SQL views, KPI tables, CSV exports and dashboard datasets."""

from collections.abc import Callable
from dataclasses import dataclass
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.feeds import FEEDS
from tillhouse.functions.numbers import sum_money
from tillhouse.operators.rows import union_all
from tillhouse.plans.views import CUSTOMER_VIEW, SALES_VIEW, repoint_views
from tillhouse.reporting import dashboard
from tillhouse.reporting.kpis import compute_all_kpis
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_exports import read_export, write_export
from tillhouse.sources.scratch import materialize_all
from tillhouse.sources.store import DEFAULT_PARTITION, Store, Table
from tillhouse.warehouse.marts import CUSTOMER_KPIS_COLUMNS, SALES_ANALYSIS_COLUMNS
from tillhouse.warehouse.model import TABLE_BUILDERS, SalesModel


@dataclass(frozen=True, eq=False)
class Mart:
    """A data mart's view name, declared schema and the function that returns its rows."""

    view: str
    columns: dict[str, str]
    rows: Callable[[SalesModel], DataFrame]

    @property
    def export(self) -> Table:
        """The table entry under which the store commits the mart's CSV export."""
        return Table(f"{self.view}_csv")

    @property
    def export_place(self) -> str:
        """The path of the committed CSV files, relative to the store root."""
        return f"exports/{self.view}"


SALES_MART = Mart(SALES_VIEW, SALES_ANALYSIS_COLUMNS, attrgetter("sales"))
CUSTOMER_MART = Mart(CUSTOMER_VIEW, CUSTOMER_KPIS_COLUMNS, attrgetter("customer_kpis"))
MARTS = (SALES_MART, CUSTOMER_MART)


@dataclass(frozen=True)
class Dataset:
    """A dashboard dataset and the SQL expression that is summed for its control total."""

    page: int
    build: Callable[[DataFrame], DataFrame]
    mart: Mart = SALES_MART
    control: str = "net_revenue"

    @property
    def table(self) -> Table:
        """The table that stores the dataset."""
        return Table(self.build.__name__)


MATRIX_CELLS = f"explode(array({', '.join(dashboard.MONTH_COLUMNS.values())}))"
DATASETS = (
    Dataset(1, dashboard.executive_cards),
    Dataset(1, dashboard.revenue_trend, control="if(grain = 'day', net_revenue, NULL)"),
    Dataset(1, dashboard.revenue_by_segment),
    Dataset(2, dashboard.category_month_matrix, control=MATRIX_CELLS),
    Dataset(2, dashboard.product_units, control="units_sold"),
    Dataset(3, dashboard.revenue_by_geography),
    Dataset(3, dashboard.customer_value_frequency, CUSTOMER_MART, "lifetime_value"),
    Dataset(3, dashboard.customer_detail, CUSTOMER_MART, "lifetime_value"),
)
# The columns that the datasets read from each mart.
IMPORTED_COLUMNS = {
    SALES_MART: """order_id order_date month city country segment product_id product_name category
        quantity net_revenue is_valid_sale""".split(),
    CUSTOMER_MART: list(CUSTOMER_KPIS_COLUMNS),
}


def commit(store: Store) -> None:
    """Commit the store, then sync the exports and catalog views to the new state."""
    store.commit()
    sync_exports_and_views(store)


def sync_exports_and_views(store: Store) -> None:
    """Install committed exports at their published paths and repoint the views. Idempotent."""
    for mart in MARTS:
        if mart.export in store:
            store.install(mart.export, mart.export_place)
    repoint_views(store)


def publish_views(model: SalesModel) -> None:
    """Register both marts as temporary views."""
    for mart in MARTS:
        mart.rows(model).createOrReplaceTempView(mart.view)


def publish_tables(model: SalesModel, store: Store) -> None:
    """Register temporary views for every layer's tables and the store's other non-export tables."""
    views = {feed.staging_table: model.staged(feed) for feed in FEEDS}
    views |= {table.name: model.table(table) for table in TABLE_BUILDERS}
    other_tables = (
        set(store.table_names()) - set(views) - {mart.export.name for mart in MARTS}
    )
    views |= {name: store.read(Table(name)) for name in other_tables}
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def write_kpis(model: SalesModel, store: Store) -> dict[str, DataFrame]:
    """Write each of the six KPI results in full to a table of the same name and read them back."""
    results = compute_all_kpis(model)
    run_concurrently(
        store.spark, results, lambda name: store.replace(Table(name), results[name])
    )
    return {name: store.read(Table(name)) for name in results}


def export_marts(model: SalesModel, store: Store) -> None:
    """Write both marts as CSV; they replace the previous exports on the next :func:`commit`."""

    def export_mart(mart: Mart) -> None:
        df = mart.rows(model)
        output_dir = store.new_folder(mart.export.name)
        write_export(df, output_dir)
        store.register(mart.export, df.schema, {DEFAULT_PARTITION: output_dir})

    run_concurrently(store.spark, MARTS, export_mart)


def export_folder(store: Store, mart: Mart) -> str:
    """Return the stable path of the mart's current CSV export."""
    return f"{store.root}/{mart.export_place}"


def import_mart(store: Store, mart: Mart) -> DataFrame:
    """Read the mart's current CSV export with its declared schema."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in mart.columns.items()
    )
    return read_export(store.spark, export_folder(store, mart), schema)


def refresh_dashboard(store: Store) -> DataFrame:
    """Rebuild the dashboard datasets from the CSV exports only and return each one's totals."""
    imports = {
        mart: import_mart(store, mart).select(IMPORTED_COLUMNS[mart]) for mart in MARTS
    }
    marts = materialize_all(imports, store.keep)

    def refresh_dataset(dataset: Dataset) -> DataFrame:
        store.replace(dataset.table, dataset.build(marts[dataset.mart]))
        stored_df = store.read(dataset.table)
        return stored_df.selectExpr(f"{dataset.control} AS value").select(
            lit(dataset.table.name).alias("dataset"),
            lit(dataset.page).alias("page"),
            lit(stored_df.count()).cast("bigint").alias("row_count"),
            sum_money("value").alias("control_total"),
        )

    return union_all(run_concurrently(store.spark, DATASETS, refresh_dataset))
