"""Product ABC classification and monthly sales rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import add_months, col, desc, lag, trunc, when

from tillhouse.functions.dates import format_year_month
from tillhouse.functions.numbers import sum_money, safe_divide
from tillhouse.operators.ranking import dense_rank, add_global_running_totals
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.marts import aggregate_sales_by_product


def assign_abc_classes(
    valid_lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products with positive revenue by the cumulative share of higher-ranked products."""
    revenue = valid_lines.groupBy("product_id").agg(
        sum_money("net_revenue").alias("net_revenue")
    )
    sort_keys = [desc("net_revenue"), "product_id"]
    ranked = add_global_running_totals(
        revenue.filter("net_revenue > 0"), sort_keys, ["net_revenue"]
    )
    running_revenue = col("running_net_revenue")
    total_revenue = col("total_net_revenue")
    preceding_revenue = running_revenue - col("net_revenue")
    abc_class = (
        when(preceding_revenue * 100 < total_revenue * a_percent, "A")
        .when(preceding_revenue * 100 < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "net_revenue",
        col("position").alias("revenue_position"),
        safe_divide(running_revenue, total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def rank_by_category_month(
    valid_lines: DataFrame, products: DataFrame, max_rank: int = 5
) -> DataFrame:
    """Return top products by units per category and month, with their prior calendar month rank."""
    monthly_sales = aggregate_sales_by_product(
        valid_lines, products, trunc("order_date", "month").alias("month")
    )
    ranked = dense_rank(
        materialize(monthly_sales), "quantity", "sales_rank", by=["category", "month"]
    )
    product_window = Window.partitionBy("product_id").orderBy("month")
    sold_last_month = lag("month").over(product_window) == add_months("month", -1)
    return ranked.select(
        "category",
        format_year_month("month").alias("sales_month"),
        "product_id",
        "sales_rank",
        when(sold_last_month, lag("sales_rank").over(product_window)).alias(
            "previous_rank"
        ),
        col("quantity").alias("units_sold"),
        "net_revenue",
    ).filter(col("sales_rank") <= max_rank)
