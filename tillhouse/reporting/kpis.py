"""The six KPIs computed directly from the sales fact table.

``lines`` are fact rows with their ``is_valid_sale`` flag; ``valid_lines`` are those flagged 1.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, trunc

from tillhouse.functions.dates import format_year_month
from tillhouse.functions.numbers import (
    PERCENT_TYPE,
    TOTAL_TYPE,
    divide_to_cents,
    sum_money,
    sum_money_if,
)
from tillhouse.operators.ranking import dense_rank
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.marts import aggregate_sales_by_product
from tillhouse.warehouse.model import SalesModel


def revenue_summary(lines: DataFrame) -> DataFrame:
    """Return total gross revenue, discounts and net revenue, plus net revenue of valid sales."""
    return lines.agg(
        sum_money("gross_revenue").alias("total_gross_revenue"),
        sum_money("discount_amount").alias("total_discount_amount"),
        sum_money("net_revenue").alias("total_net_revenue"),
        sum_money_if(col("is_valid_sale") == 1, "net_revenue").alias(
            "net_revenue_valid_orders"
        ),
    )


def average_order_value(valid_lines: DataFrame) -> DataFrame:
    """Return the unweighted mean net revenue per valid order."""
    mean = divide_to_cents(F.sum("net_revenue"), count_distinct("order_id"))
    return valid_lines.agg(mean.alias("average_order_value"))


def sales_volume(valid_lines: DataFrame) -> DataFrame:
    """Count the orders, units and distinct products in valid sales."""
    return valid_lines.agg(
        count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").alias("total_units_sold"),
        count_distinct("product_id").alias("total_distinct_products_sold"),
    )


def cancellation_rate(lines: DataFrame) -> DataFrame:
    """Return the percentage of orders cancelled or returned, excluding orders without lines."""
    orders = lines.select("order_id", "is_valid_sale").distinct()
    invalid_count = F.sum(1 - col("is_valid_sale"))
    return orders.agg(
        count("*").alias("total_orders"),
        invalid_count.alias("cancelled_or_returned_orders"),
        divide_to_cents(invalid_count * 100, count("*"), PERCENT_TYPE).alias(
            "cancellation_rate_pct"
        ),
    )


def top_products(
    valid_lines: DataFrame, products: DataFrame, ranks: int = 5
) -> DataFrame:
    """Return the top-ranked products by units sold; ties can produce more than ``ranks`` rows."""
    product_sales = materialize(aggregate_sales_by_product(valid_lines, products))
    return (
        dense_rank(product_sales, "quantity", "sales_rank", top=ranks)
        .select(
            "sales_rank",
            "product_id",
            "product_name",
            "category",
            col("quantity").alias("total_units_sold"),
            col("net_revenue").alias("total_net_revenue"),
        )
        .orderBy("sales_rank", "product_id")
    )


def monthly_growth(valid_lines: DataFrame) -> DataFrame:
    """Return monthly net revenue, its running total, and growth over the prior month with sales."""
    monthly_revenue = valid_lines.groupBy(
        trunc("order_date", "month").alias("month")
    ).agg(sum_money("net_revenue").alias("revenue"))
    # An unpartitioned window is safe here: it has one row per month regardless of fact table size.
    window = Window.orderBy("month")
    previous = lag("revenue").over(window)
    return monthly_revenue.select(
        format_year_month("month").alias("sales_month"),
        col("revenue").alias("monthly_net_revenue"),
        F.sum("revenue").over(window).cast(TOTAL_TYPE).alias("cumulative_net_revenue"),
        previous.alias("previous_month_revenue"),
        divide_to_cents((col("revenue") - previous) * 100, previous).alias(
            "mom_growth_pct"
        ),
    ).orderBy("sales_month")


def compute_all_kpis(model: SalesModel) -> dict[str, DataFrame]:
    """Return the six KPI DataFrames, keyed by name."""
    return {
        "revenue_summary": revenue_summary(model.lines),
        "average_order_value": average_order_value(model.valid_lines),
        "sales_volume": sales_volume(model.valid_lines),
        "cancellation_rate": cancellation_rate(model.lines),
        "top_products": top_products(model.valid_lines, model.products),
        "monthly_growth": monthly_growth(model.valid_lines),
    }
