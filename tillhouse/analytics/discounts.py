"""The cost of discounts and their effect on sales volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tillhouse.functions.numbers import sum_money, sum_money_if, safe_divide
from tillhouse.operators.joins import skew_join
from tillhouse.warehouse.marts import add_product_category


def compute_discount_effectiveness(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute discount cost and lost and retained revenue per current segment and discount rate."""
    measure_columns = ("quantity", "gross_revenue", "discount_amount", "net_revenue")
    orders = lines.groupBy(
        "order_id", "customer_id", "discount_pct", "is_valid_sale"
    ).agg(*[F.sum(name).alias(name) for name in measure_columns])
    is_valid = col("is_valid_sale") == 1
    return (
        skew_join(orders, customers, "customer_id")
        .groupBy("segment", "discount_pct")
        .agg(
            count("*").alias("total_orders"),
            count_if(~is_valid).alias("invalid_orders"),
            F.sum("quantity").alias("units"),
            sum_money("gross_revenue").alias("gross_revenue"),
            sum_money("discount_amount").alias("discount_amount"),
            sum_money_if(~is_valid, "net_revenue").alias("lost_net_revenue"),
            sum_money_if(is_valid, "net_revenue").alias("valid_net_revenue"),
        )
        .withColumn(
            "kept_share", safe_divide(col("valid_net_revenue"), col("gross_revenue"))
        )
    )


def fit_discount_response(valid_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least squares regression of line quantity on discount (0 to 100%) per category.

    Moments are summed as integers, per product before the category join. This makes the fit
    independent of row order and gives a variance of exactly 0 for constant values.
    """
    x = (col("discount_pct") * 100).cast("bigint")
    y = col("quantity").cast("bigint")
    terms = {"n": lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    product_moments = (
        valid_lines.filter("discount_pct BETWEEN 0 AND 100")
        .groupBy("product_id")
        .agg(
            *[
                F.sum(term.cast("decimal(20,0)")).alias(name)
                for name, term in terms.items()
            ]
        )
    )
    category_moments = (
        add_product_category(product_moments, products)
        .groupBy("category")
        .agg(*[F.sum(name).alias(name) for name in terms])
    )

    def scaled_covariance(left: str, right: str) -> Column:
        return (col("n") * col(left + right) - col(left) * col(right)).cast("double")

    slope_per_bp = safe_divide(scaled_covariance("x", "y"), scaled_covariance("x", "x"))
    return category_moments.select(
        "category",
        col("n").cast("bigint").alias("line_count"),
        ((col("y") - slope_per_bp * col("x")) / col("n")).alias("intercept"),
        (slope_per_bp * 100).alias("slope"),
        (
            slope_per_bp
            * safe_divide(scaled_covariance("x", "y"), scaled_covariance("y", "y"))
        ).alias("r_squared"),
    )
