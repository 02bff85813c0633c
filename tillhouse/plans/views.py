"""Catalog views of the two marts, for tools that use a live connection.

Each view is pinned to the folders of one commit, so readers never see a partial merge. The store
records the database name, and every later commit repoints the views at its own folders. The views
share the catalog's lifetime: application-scoped by default, persistent with a metastore.
"""

from tillhouse.sources.filesystem import Folder
from tillhouse.sources.store import Store, Table
from tillhouse.warehouse import tables
from tillhouse.warehouse.marts import CUSTOMER_KPIS_COLUMNS, SALES_ANALYSIS_COLUMNS
from tillhouse.warehouse.model import SalesModel

SALES_VIEW = "vw_sales_analysis"
CUSTOMER_VIEW = "vw_customer_kpis"
VIEWED_TABLES = (*tables.DIMENSIONS, tables.FACT_SALES, tables.CUSTOMER_KPIS)


def publish_live_views(store: Store, database: str) -> None:
    """Create both views in a catalog database and register them for update on later commits."""
    store.notes["database"] = database
    repoint_views(store)
    store.commit()


def repoint_views(store: Store) -> None:
    """Point the store's catalog views, if any, at its current tables."""
    if "database" not in store.notes:
        return
    spark = store.spark
    root = Folder(store.spark, store.root).absolute_path
    customers, products, calendar, fact, kpis = (
        _files(store, t, root) for t in VIEWED_TABLES
    )
    invalid_statuses = ", ".join(
        map(_quote_literal, SalesModel.from_store(store).rules.invalid_statuses)
    )
    definitions = {
        SALES_VIEW: f"""
            SELECT {", ".join(SALES_ANALYSIS_COLUMNS)}
            FROM (SELECT *, if(status IN ({invalid_statuses or "NULL"}), 0, 1) AS is_valid_sale FROM {fact})
            JOIN {calendar} USING (date_id)
            JOIN (SELECT product_id, product_name, category FROM {products}) USING (product_id)
            JOIN (SELECT * EXCEPT (order_date, order_id) FROM {customers}) USING (customer_id)
        """,
        CUSTOMER_VIEW: f"SELECT {', '.join(CUSTOMER_KPIS_COLUMNS)} FROM {kpis}",
    }
    database = _quote_identifier(store.notes["database"])
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_literal(f'{root}/catalog')}"
    )
    for view, definition in definitions.items():
        # Use ALTER because replacing a view leaves it briefly missing.
        command = (
            "ALTER" if spark.catalog.tableExists(f"{database}.{view}") else "CREATE"
        )
        spark.sql(f"{command} VIEW {database}.{view} AS {definition}")


def _files(store: Store, table: Table, root: str) -> str:
    """Return a SQL relation over the table's folders."""
    if folders := [
        path.removeprefix(f"{store.root}/") for path in store.folders(table).values()
    ]:
        return "parquet." + _quote_identifier(f"{root}/{{{','.join(folders)}}}")
    nulls = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in store.read(table).dtypes
    )
    return f"(SELECT {nulls} WHERE false)"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
