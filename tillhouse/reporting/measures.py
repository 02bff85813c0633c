"""The dashboard's four measures: net revenue, orders, average ticket and share of invalid orders.

Unlike the KPIs they include cancelled and returned orders, unless a slicer filters those out.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillhouse.functions.numbers import sum_money, zero_if_null, safe_divide


def slice_sales(sales: DataFrame, **slicers: Collection | None) -> DataFrame:
    """Filter sales to each slicer's selected values; an empty selection applies no filter."""
    for column, selected_values in slicers.items():
        if selected_values:
            sales = sales.filter(col(column).isin(list(selected_values)))
    return sales


def net_revenue(sales: DataFrame, *by: Column | str) -> DataFrame:
    """Sum net revenue per group. It is additive, so sales may be pre-aggregated at a finer grain."""
    return sales.groupBy(*by).agg(sum_money("net_revenue").alias("net_revenue"))


def aggregate_order_totals(sales: DataFrame, *by: str) -> DataFrame:
    """Return ``net_revenue``, ``total_orders`` and ``invalid_orders`` per group."""
    orders = net_revenue(sales, *dict.fromkeys([*by, "order_id", "is_valid_sale"]))
    return orders.groupBy(*by).agg(
        sum_money("net_revenue").alias("net_revenue"),
        count("*").alias("total_orders"),
        count_if(col("is_valid_sale") == 0).alias("invalid_orders"),
    )


def sum_order_totals() -> list[Column]:
    """Return aggregate expressions that roll up the totals of groups with no orders in common."""
    return [
        sum_money("net_revenue").alias("net_revenue"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("invalid_orders").alias("invalid_orders"),
    ]


def compute_measures(order_totals: DataFrame, *label_columns: str) -> DataFrame:
    """Compute the four measures from order totals, keeping the given label columns."""
    order_count = col("total_orders")
    return order_totals.select(
        *label_columns,
        "net_revenue",
        zero_if_null(order_count).alias("total_orders"),
        safe_divide(col("net_revenue"), order_count).alias("average_ticket"),
        safe_divide(col("invalid_orders"), order_count).alias("invalid_order_share"),
    )


def measures(sales: DataFrame, *by: str) -> DataFrame:
    """Compute the four measures per group of order lines, or over all lines if ``by`` is empty."""
    return compute_measures(aggregate_order_totals(sales, *by), *by)
