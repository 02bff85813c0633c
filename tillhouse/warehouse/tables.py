"""Keys and file layout of the warehouse's stored tables.

Deliveries mostly affect recent orders, so tables that grow with sales are partitioned by month,
and per-customer and per-product tables by the year of the latest order.
"""

from tillhouse.feeds import FEEDS, ORDER_ITEMS, ORDERS
from tillhouse.sources.store import Table
from tillhouse.warehouse.star import CUSTOMERS, PRODUCTS


def month_partition_expr(column: str) -> str:
    """Return a SQL expression for partitioning by the month of a date or timestamp column."""
    return f"date_format({column}, 'yyyy-MM')"


# The ``staging`` module manages the layout of these tables, as runs sorted by id.
STAGING = {feed: Table(feed.staging_table) for feed in FEEDS}
STAGED_LINES_BY_ID = Table(f"{ORDER_ITEMS.staging_table}_by_id")
STAGED_FILES = {feed: Table(f"{feed.staging_table}_files") for feed in FEEDS}

CLEAN_ORDERS = Table(
    "clean_orders",
    key=("order_id",),
    required=("order_date",),
    partition_by=month_partition_expr("order_date"),
    sort_by=("customer_id",),
)
# Order lines have no date column, so the stored table retains ``loaded_at`` for partitioning.
CLEAN_ORDER_ITEMS = Table(
    "clean_order_items",
    key=("order_item_id",),
    required=("order_id",),
    partition_by=month_partition_expr("loaded_at"),
    sort_by=("order_id",),
    lineage=("loaded_at",),
)
CLEAN = {ORDERS: CLEAN_ORDERS, ORDER_ITEMS: CLEAN_ORDER_ITEMS}

# These two dimensions record each row's source order or line, so merges need not read history.
DIM_CUSTOMERS = Table(
    "dim_customers",
    key=("customer_id",),
    partition_by="year(order_date)",
    sort_by=("customer_id",),
    lineage=CUSTOMERS.source,
)
DIM_PRODUCTS = Table(
    "dim_products",
    key=("product_id",),
    partition_by="year(order_date)",
    sort_by=("product_id",),
    lineage=PRODUCTS.source,
)
DIM_DATE = Table("dim_date", key=("date_id",))
DIMENSIONS = (DIM_CUSTOMERS, DIM_PRODUCTS, DIM_DATE)

FACT_SALES = Table(
    "fact_sales",
    key=("order_item_id",),
    partition_by=month_partition_expr("order_date"),
    sort_by=("order_date", "order_id"),
    lookup_columns=("customer_id", "product_id", "order_id"),
)

CUSTOMER_KPIS = Table(
    "customer_kpis",
    key=("customer_id",),
    partition_by="year(last_order_date)",
    sort_by=("customer_id",),
)
