"""SCD Type 2 history, reconstructed from orders, for attributes that the dimensions overwrite.

Rows are reduced to daily grain first, so a window partition has at most one row per calendar day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, min_by, row_number, struct

from tillhouse.operators.rows import (
    drop_consecutive_duplicates,
    keep_latest,
    drop_missing_keys,
)

TRACKED_ATTRIBUTES = ("segment", "country", "city")


def build_customer_history(orders: DataFrame) -> DataFrame:
    """Build customer history, with a new version each time the segment or address changes.

    Each day uses the order with the greatest id. ``valid_to`` is exclusive, and null if current.
    """
    customer_orders = drop_missing_keys(orders, "customer_id")
    daily_snapshots = keep_latest(
        customer_orders, ["customer_id", "order_date"], ["order_id"]
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    return drop_consecutive_duplicates(
        daily_snapshots, customer_window, *TRACKED_ATTRIBUTES
    ).select(
        "customer_id",
        row_number().over(customer_window).alias("version_no"),
        *TRACKED_ATTRIBUTES,
        col("order_date").alias("valid_from"),
        lead("order_date").over(customer_window).alias("valid_to"),
    )


def build_product_price_history(fact: DataFrame) -> DataFrame:
    """Build one row per product and period of constant price, with the units sold in that period.

    The daily price is the most frequent positive line price, with ties resolved to the lowest.
    """
    daily_prices = (
        drop_missing_keys(fact, "product_id")
        .filter("unit_price > 0")
        .groupBy("product_id", "order_date", "unit_price")
        .agg(count("*").alias("lines"), F.sum("quantity").alias("units"))
        .groupBy("product_id", "order_date")
        .agg(
            min_by("unit_price", struct(-col("lines"), "unit_price")).alias(
                "unit_price"
            ),
            F.sum("units").alias("units"),
        )
    )
    product_window = Window.partitionBy("product_id")
    date_window = product_window.orderBy("order_date")
    # Units sold in a period = remaining units at its start - remaining units at the next start.
    remaining_units = (
        F.sum("units").over(product_window)
        - F.sum("units").over(date_window)
        + col("units")
    )
    periods = drop_consecutive_duplicates(
        daily_prices.withColumn("onward", remaining_units), date_window, "unit_price"
    )
    return periods.select(
        "product_id",
        col("order_date").alias("valid_from"),
        lead("order_date").over(date_window).alias("valid_to"),
        "unit_price",
        lag("unit_price").over(date_window).alias("previous_price"),
        (col("onward") - lead("onward", 1, 0).over(date_window)).alias("units_sold"),
    )
