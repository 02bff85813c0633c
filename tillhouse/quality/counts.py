"""Single-row summaries of each layer's row counts, used to sanity-check a load."""

from pyspark.sql import DataFrame

from tillhouse.feeds import FEEDS, ORDER_ITEMS, ORDERS
from tillhouse.operators.constraints import count_rows
from tillhouse.warehouse.cleaning import is_imputed_email
from tillhouse.warehouse.model import SalesModel
from tillhouse.warehouse.tables import DIMENSIONS, FACT_SALES


def staging_counts(model: SalesModel) -> DataFrame:
    """Count the staged rows of each feed, including duplicate and invalid rows."""
    return count_rows(
        {f"total_{feed.staging_table}": model.staged(feed) for feed in FEEDS}
    )


def cleaning_counts(model: SalesModel) -> DataFrame:
    """Count staged rows, clean rows, and clean orders with an imputed email."""
    return count_rows(
        {
            "total_stg_orders": model.staged(ORDERS),
            "total_clean_orders": model.orders,
            "total_stg_items": model.staged(ORDER_ITEMS),
            "total_clean_items": model.items,
            "imputed_emails": model.orders.filter(is_imputed_email(model.rules)),
        }
    )


def star_counts(model: SalesModel) -> DataFrame:
    """Count the rows in each dimension table and the fact table."""
    star_tables = (*DIMENSIONS, FACT_SALES)
    return count_rows(
        {f"total_{table.name}": model.table(table) for table in star_tables}
    )
