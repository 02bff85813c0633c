"""Referential integrity and plausibility checks on the clean tables and the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillhouse.operators.constraints import find_orphans
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import exact_quantiles
from tillhouse.operators.rows import drop_missing_keys, union_all
from tillhouse.warehouse.model import SalesModel

EMAIL_PATTERN = r"\A[^@\s]+@[^@\s]+\.[^@\s]+\z"


def orphan_rows(model: SalesModel) -> DataFrame:
    """Return the ``relation``, row ID and missing key of each referential integrity violation."""
    relations = {
        "line_without_order": (model.items, "order_item_id", model.orders, "order_id"),
        "order_without_lines": (
            model.orders,
            "order_id",
            model.items.select("order_id").distinct(),
            "order_id",
        ),
        "fact_without_customer": (
            model.fact,
            "order_item_id",
            model.customers,
            "customer_id",
        ),
        "fact_without_product": (
            model.fact,
            "order_item_id",
            model.products,
            "product_id",
        ),
        "fact_without_date": (model.fact, "order_item_id", model.calendar, "date_id"),
    }
    return union_all(
        find_orphans(child_df, parent_df, join_key).select(
            lit(relation).alias("relation"),
            col(id_column).alias("row_id"),
            col(join_key).cast("string").alias("missing_key"),
        )
        for relation, (child_df, id_column, parent_df, join_key) in relations.items()
    )


def implausible_orders(orders: DataFrame) -> DataFrame:
    """Return one row per order and ``problem`` not caught by cleaning, with the bad ``value``."""
    checks = {
        "discount_out_of_range": ("discount_pct", ~col("discount_pct").between(0, 100)),
        "signup_after_order": ("signup_date", col("signup_date") > col("order_date")),
        "malformed_email": ("email", ~col("email").rlike(EMAIL_PATTERN)),
    }
    values = {
        problem: when(condition, col(column).cast("string"))
        for problem, (column, condition) in checks.items()
    }
    unpivoted = orders.withColumns(values).unpivot(
        "order_id", list(checks), "problem", "value"
    )
    return unpivoted.dropna(subset="value")


def unit_price_outliers(items: DataFrame, factor: int = 3) -> DataFrame:
    """Return lines priced at 0 or less, or over ``factor`` times off their product's median."""
    lines = drop_missing_keys(items, "product_id").select(
        "order_item_id", "product_id", "unit_price"
    )
    price = col("unit_price")
    median = col("median_price")
    medians = exact_quantiles(
        lines.filter(price > 0), "unit_price", {"median_price": 50}, by=["product_id"]
    )
    reason = (
        when(price <= 0, "not_positive")
        .when(price > median * factor, "high")
        .when(price * factor < median, "low")
    )
    lines_with_median = skew_join(lines, medians, "product_id", how="left")
    return lines_with_median.withColumn("reason", reason).dropna(subset="reason")
