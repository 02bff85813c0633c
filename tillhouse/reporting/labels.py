"""Revenue by label, using case- and accent-insensitive grouping."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    min_by,
    row_number,
    struct,
)

from tillhouse.functions.numbers import sum_money
from tillhouse.functions.text import fold
from tillhouse.operators.joins import skew_join

CUSTOMER_LABELS = ("segment", "country", "city")
SUM_COLUMNS = ("lines", "orders", "net_revenue")


def revenue_by_folded_labels(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return revenue and orders per segment, category, country and city, ignoring case and accents.

    Each group is labeled with the spelling that has the most lines; ties go to the first in sort
    order.
    """
    spelling_totals = _aggregate_customer_labels(lines, customers).unionByName(
        _aggregate_category_labels(lines, products)
    )
    return (
        spelling_totals.groupBy("attribute", "folded")
        .agg(
            min_by("spelling", struct(-col("lines"), "spelling")).alias("label"),
            count("*").alias("spellings"),
            sum_money("net_revenue").alias("net_revenue"),
            F.sum("orders").alias("total_orders"),
        )
        .drop("folded")
    )


def _aggregate_customer_labels(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate sales by customer attribute and spelling.

    Each order has one customer, so labels can be normalized after aggregation.
    """
    customer_totals = lines.groupBy("customer_id").agg(
        count("*").alias("lines"),
        count_distinct("order_id").alias("orders"),
        F.sum("net_revenue").alias("net_revenue"),
    )
    return (
        customer_totals.join(customers, "customer_id")
        .unpivot(SUM_COLUMNS, CUSTOMER_LABELS, "attribute", "spelling")
        .fillna("", "spelling")
        .groupBy("attribute", "spelling")
        .agg(*[F.sum(name).alias(name) for name in SUM_COLUMNS])
        .withColumn("folded", fold("spelling"))
    )


def _aggregate_category_labels(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by category spelling.

    An order with several spellings of a category is counted once, under the first in sort order.
    """
    labels = products.select(
        "product_id",
        col("category").alias("spelling"),
        fold("category").alias("folded"),
    )
    label_window = Window.partitionBy("order_id", "folded").orderBy("spelling")
    return (
        skew_join(lines, labels, "product_id")
        .groupBy("order_id", "folded", "spelling")
        .agg(count("*").alias("lines"), F.sum("net_revenue").alias("net_revenue"))
        .withColumn("orders", (row_number().over(label_window) == 1).cast("int"))
        .groupBy("folded", "spelling")
        .agg(
            lit("category").alias("attribute"),
            *[F.sum(name).alias(name) for name in SUM_COLUMNS]
        )
    )
