"""The two reporting marts: one row per order line, and one row per customer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    max_by,
    struct,
    when,
)

from tillhouse.functions.dates import get_calendar_fields
from tillhouse.functions.numbers import (
    AMOUNT_TYPE,
    PERCENT_TYPE,
    PRICE_TYPE,
    TOTAL_TYPE,
    divide_to_cents,
    sum_money,
    zero_if_null,
)
from tillhouse.operators.joins import skew_join
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.warehouse.star import CUSTOMERS, line_revenue

DAYS_PER_MONTH = 30

# Output schemas of the two marts, in published column order.
SALES_ANALYSIS_COLUMNS = {
    "order_item_id": "string",
    "order_id": "string",
    "order_date": "date",
    "year": "int",
    "quarter": "int",
    "month": "int",
    "month_name": "string",
    "day_of_week_name": "string",
    "customer_id": "string",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "city": "string",
    "country": "string",
    "segment": "string",
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "quantity": "int",
    "unit_price": PRICE_TYPE,
    "discount_pct": PERCENT_TYPE,
    "gross_revenue": AMOUNT_TYPE,
    "discount_amount": AMOUNT_TYPE,
    "net_revenue": AMOUNT_TYPE,
    "status": "string",
    "is_valid_sale": "int",
}
CUSTOMER_KPIS_COLUMNS = {
    "customer_id": "string",
    "first_name": "string",
    "last_name": "string",
    "segment": "string",
    "country": "string",
    "total_orders": "bigint",
    "first_order_date": "date",
    "last_order_date": "date",
    "customer_lifespan_days": "int",
    "lifetime_value": TOTAL_TYPE,
    "avg_order_value": TOTAL_TYPE,
    "purchase_frequency_monthly": AMOUNT_TYPE,
}


def flag_valid_sale(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``is_valid_sale``: 0 if the status is in ``rules.invalid_statuses``, otherwise 1."""
    is_invalid_status = col("status").isin(*rules.invalid_statuses)
    return rows.withColumn("is_valid_sale", when(is_invalid_status, 0).otherwise(1))


def sales_analysis(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Enrich each fact row with calendar fields and current customer and product attributes.

    Calendar fields are derived from the date rather than joined. Revenue columns are recomputed
    after the joins to reduce shuffle size.
    """
    fact_without_revenue = fact.drop("gross_revenue", "discount_amount", "net_revenue")
    sales = skew_join(fact_without_revenue, products.drop("unit_price"), "product_id")
    sales = skew_join(sales, customers, "customer_id").withColumns(
        get_calendar_fields("order_date")
    )
    sales_with_revenue = sales.select("*", *line_revenue())
    return flag_valid_sale(sales_with_revenue, rules).select(*SALES_ANALYSIS_COLUMNS)


def aggregate_sales_by_customer(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum ``quantity`` and ``net_revenue`` per customer, then join customer attributes."""
    return _sum_quantity_and_revenue(lines, "customer_id").join(
        customers, "customer_id"
    )


def aggregate_sales_by_product(
    lines: DataFrame, products: DataFrame, *group_by: Column | str
) -> DataFrame:
    """Sum quantity and net revenue per product and ``group_by``, then join product attributes."""
    totals = _sum_quantity_and_revenue(lines, "product_id", *group_by)
    return totals.join(products.drop("unit_price"), "product_id")


def add_product_category(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add the current ``category`` of each row's product."""
    return skew_join(rows, products.select("product_id", "category"), "product_id")


def compute_customer_activity(orders: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute order count, lifespan and frequency per customer, including cancelled or empty orders.

    The monthly frequency is null for a customer whose orders all fall on one day. Additional
    ``aggregates`` over the orders are computed in the same shuffle.
    """
    activity = orders.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        *aggregates,
    )
    lifespan = datediff("last_order_date", "first_order_date")
    frequency = divide_to_cents(
        col("total_orders") * DAYS_PER_MONTH, lifespan, AMOUNT_TYPE
    )
    return activity.withColumns(
        {"customer_lifespan_days": lifespan, "purchase_frequency_monthly": frequency}
    )


def add_customer_lifetime_value(
    valid_lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add each customer's lifetime value (0 if no valid lines) and average valid order value."""
    spending = valid_lines.groupBy("customer_id").agg(
        sum_money("net_revenue").alias("spent"),
        count_distinct("order_id").alias("valid_orders"),
    )
    return customers.join(spending, "customer_id", "left").select(
        *customers.columns,
        zero_if_null("spent").alias("lifetime_value"),
        divide_to_cents(col("spent"), col("valid_orders")).alias("avg_order_value"),
    )


def customer_kpis(
    fact: DataFrame, orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute per-customer activity metrics from all orders and value metrics from valid lines."""
    valid_lines = flag_valid_sale(fact, rules).filter("is_valid_sale = 1")
    output_attributes = [
        name for name in CUSTOMERS.attributes if name in CUSTOMER_KPIS_COLUMNS
    ]
    latest = max_by(struct(*output_attributes), struct(*CUSTOMERS.source)).alias(
        "latest"
    )
    activity = compute_customer_activity(orders, latest).select("*", "latest.*")
    return add_customer_lifetime_value(valid_lines, activity).select(
        *CUSTOMER_KPIS_COLUMNS
    )


def _sum_quantity_and_revenue(lines: DataFrame, *group_by: Column | str) -> DataFrame:
    return lines.groupBy(*group_by).agg(
        F.sum("quantity").alias("quantity"),
        sum_money("net_revenue").alias("net_revenue"),
    )
