"""Datasets for the three dashboard pages.

``sales`` is the line-level mart, including invalid sales. Only the named columns are read, and all
datasets except the cards are additive, so they also accept pre-aggregated sales.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, trunc, when

from tillhouse.functions.numbers import sum_money
from tillhouse.operators.ranking import dense_rank
from tillhouse.reporting.measures import measures, net_revenue
from tillhouse.sources.scratch import materialize

GRAINS = ("year", "quarter", "month", "day")
MONTH_COLUMNS = {month: f"month_{month:02d}" for month in range(1, 13)}


def executive_cards(sales: DataFrame) -> DataFrame:
    """Return the four headline measures as a single row."""
    return measures(sales)


def period_start(grain: str) -> Column:
    """Truncate ``order_date`` to the given grain: year, quarter, month or day."""
    start = col("order_date") if grain == "day" else trunc("order_date", grain)
    return start.alias("period_start")


def revenue_trend(sales: DataFrame) -> DataFrame:
    """Return net revenue per year, quarter, month and day of ``order_date``."""
    periods = [
        struct(lit(grain).alias("grain"), period_start(grain)) for grain in GRAINS
    ]
    daily_revenue = net_revenue(sales, "order_date").select(
        inline(array(periods)), "net_revenue"
    )
    return net_revenue(daily_revenue, "grain", "period_start")


def revenue_by_segment(sales: DataFrame) -> DataFrame:
    """Return net revenue per customer ``segment``."""
    return net_revenue(sales, "segment")


def category_month_matrix(sales: DataFrame, *by: str) -> DataFrame:
    """Pivot net revenue to one row per ``category`` and one column per calendar ``month``.

    All years are combined unless ``by`` includes "year".
    """
    month_totals = [
        sum_money(when(col("month") == month, col("net_revenue"))).alias(name)
        for month, name in MONTH_COLUMNS.items()
    ]
    return sales.groupBy("category", *by).agg(*month_totals)


def product_units(sales: DataFrame) -> DataFrame:
    """Sum ``quantity`` per product and rank the products by that total."""
    units = sales.groupBy("product_id", "product_name").agg(
        F.sum("quantity").alias("units_sold")
    )
    return dense_rank(materialize(units), "units_sold", "units_rank")


def revenue_by_geography(sales: DataFrame) -> DataFrame:
    """Return net revenue per ``country`` and ``city``."""
    return net_revenue(sales, "country", "city")


def customer_value_frequency(customer_kpis: DataFrame) -> DataFrame:
    """Return each customer's purchase frequency and lifetime value for the scatter chart."""
    return customer_kpis.select(
        "customer_id", "purchase_frequency_monthly", "lifetime_value"
    )


def customer_detail(customer_kpis: DataFrame) -> DataFrame:
    """Return each customer's name, segment and value metrics for the detail table."""
    return customer_kpis.select(
        "customer_id",
        "first_name",
        "last_name",
        "segment",
        "lifetime_value",
        "avg_order_value",
    )
