"""The star schema: the sales fact table and its customer, product and date dimensions.

Tables use the shop's natural keys, compared as strings. Dimensions hold current values only
(SCD Type 1).
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from tillhouse.functions.dates import get_calendar_fields, date_key
from tillhouse.functions.numbers import AMOUNT_TYPE
from tillhouse.operators.joins import sieve, skew_join
from tillhouse.operators.rows import keep_latest
from tillhouse.session import reusable


@dataclass(frozen=True)
class Dimension:
    """A dimension that takes all its attributes from the latest source row for each key.

    The ``source`` columns both order the source rows and identify the selected one.
    """

    key: str
    attributes: tuple[str, ...]
    source: tuple[str, ...]

    def mentions(self, rows: DataFrame) -> DataFrame:
        """Select this dimension's key, attribute and source columns."""
        return rows.select(self.key, *self.attributes, *self.source)

    def latest(self, rows: DataFrame) -> DataFrame:
        """Return the latest row per key, including its source columns."""
        return keep_latest(self.mentions(rows), [self.key], self.source)


CUSTOMERS = Dimension(
    key="customer_id",
    attributes=(
        "first_name",
        "last_name",
        "email",
        "city",
        "country",
        "signup_date",
        "segment",
    ),
    source=("order_date", "order_id"),
)
PRODUCTS = Dimension(
    key="product_id",
    attributes=("product_name", "category", "unit_price"),
    source=("order_date", "order_item_id"),
)


def add_order_date(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``order_date`` to each line, dropping lines with no matching order."""
    return skew_join(items, orders.select("order_id", "order_date"), "order_id")


def get_latest_products(items: DataFrame, dated_items: DataFrame) -> DataFrame:
    """Return the same rows as ``PRODUCTS.latest``, using only ids and dates to deduplicate.

    Attributes are then joined back from the clean ``items``, which should be materialised.
    """
    line_keys = dated_items.select(PRODUCTS.key, *PRODUCTS.source)
    latest_keys = keep_latest(line_keys, [PRODUCTS.key], PRODUCTS.source).drop(
        PRODUCTS.key
    )
    candidates = sieve(items, latest_keys.select("order_item_id"))
    return PRODUCTS.mentions(skew_join(candidates, latest_keys, "order_item_id"))


def dim_customers(orders: DataFrame) -> DataFrame:
    """Return each customer's attributes from their latest order, regardless of its status."""
    return CUSTOMERS.latest(orders).drop(*CUSTOMERS.source)


def dim_products(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each product's name, category and price from its latest line with a matching order."""
    return PRODUCTS.latest(add_order_date(items, orders)).drop(*PRODUCTS.source)


def dim_date(orders: DataFrame) -> DataFrame:
    """Return one row per day from the first to the last ``order_date``, with or without orders."""
    date_range = orders.agg(
        sequence(F.min("order_date"), F.max("order_date")).alias("days")
    )
    days = date_range.select(explode("days").alias("full_date"))
    days_with_key = days.select(date_key("full_date").alias("date_id"), "full_date")
    return days_with_key.withColumns(get_calendar_fields("full_date"))


@reusable
def line_revenue() -> tuple[Column, Column, Column]:
    """Compute gross revenue, discount amount and net revenue from quantity, price and discount.

    Each is computed exactly and rounded independently, half away from zero, so net can differ from
    gross minus discount by a cent: 10.10 at 5% gives a discount of 0.51 and a net of 9.60.
    """
    gross = col("quantity") * col("unit_price")
    discount_rate = col("discount_pct") * lit(Decimal("0.01"))
    return (
        gross.cast(AMOUNT_TYPE).alias("gross_revenue"),
        (gross * discount_rate).cast(AMOUNT_TYPE).alias("discount_amount"),
        (gross * (1 - discount_rate)).cast(AMOUNT_TYPE).alias("net_revenue"),
    )


def fact_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join lines to their orders and compute revenue per line, regardless of order status."""
    return skew_join(items, orders, "order_id").select(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        date_key("order_date").alias("date_id"),
        "quantity",
        "unit_price",
        "discount_pct",
        *line_revenue(),
        "status",
    )
