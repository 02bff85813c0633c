"""Valid revenue over time: rolling totals, daily anomalies, and month-over-month changes.

All window functions here run on daily or monthly aggregates, not on individual order lines.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    stddev_samp,
    trunc,
    try_divide,
    when,
    year,
)

from tillhouse.functions.dates import format_year_month
from tillhouse.functions.numbers import (
    TOTAL_TYPE,
    divide_to_cents,
    sum_money,
    sum_money_if,
    zero_if_null,
)
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.marts import aggregate_sales_by_product
from tillhouse.warehouse.model import SalesModel

# 52 weeks, so that a day is compared with the same weekday.
YEAR_AGO_DAYS = 364


def compute_rolling_category_revenue(
    valid_lines: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute revenue per category and calendar day, with 7-day, 28-day and year-to-date totals."""
    daily_revenue = (
        aggregate_sales_by_product(
            valid_lines, products, col("order_date").alias("full_date")
        )
        .groupBy("category", "full_date")
        .agg(sum_money("net_revenue").alias("net_revenue"))
    )
    category_window = Window.partitionBy("category").orderBy("full_date")
    ytd_window = Window.partitionBy("category", year("full_date")).orderBy("full_date")

    def rolling_sum(days: int) -> Column:
        return (
            F.sum("net_revenue")
            .over(category_window.rowsBetween(1 - days, 0))
            .cast(TOTAL_TYPE)
        )

    return (
        _fill_missing_days(daily_revenue, calendar)
        .withColumns(
            {
                "revenue_7d": rolling_sum(7),
                "revenue_28d": rolling_sum(28),
                "revenue_ytd": F.sum("net_revenue").over(ytd_window).cast(TOTAL_TYPE),
            }
        )
        .withColumn(
            "revenue_28d_year_ago",
            lag("revenue_28d", YEAR_AGO_DAYS).over(category_window),
        )
    )


def detect_daily_anomalies(
    valid_lines: DataFrame, calendar: DataFrame, weeks: int = 8, z_threshold: int = 3
) -> DataFrame:
    """Flag daily revenue spikes and drops by z-score against the same weekday of prior weeks."""
    lines_by_date = valid_lines.groupBy(col("order_date").alias("full_date"))
    daily_revenue = calendar.join(
        lines_by_date.agg(sum_money("net_revenue").alias("sold")), "full_date", "left"
    )
    weekday_window = Window.partitionBy("day_of_week_name").orderBy("full_date")
    baseline_window = weekday_window.rowsBetween(-weeks, -1)
    revenue = zero_if_null("sold")
    has_full_baseline = count("*").over(baseline_window) == weeks
    daily_stats = daily_revenue.select(
        "full_date",
        revenue.alias("net_revenue"),
        when(
            has_full_baseline,
            F.sum(revenue).over(baseline_window).cast("double") / weeks,
        ).alias("expected_revenue"),
        when(has_full_baseline, stddev_samp(revenue).over(baseline_window)).alias(
            "spread"
        ),
    )
    z_score = try_divide(col("net_revenue") - col("expected_revenue"), "spread")
    verdict = (
        when(z_score.isNull(), "unknown")
        .when(z_score > z_threshold, "spike")
        .when(z_score < -z_threshold, "drop")
        .otherwise("normal")
    )
    return daily_stats.withColumn("verdict", verdict)


def compute_monthly_bridge(valid_lines: DataFrame) -> DataFrame:
    """Decompose each month's revenue change into volume, price, and gained and lost products.

    The base is the previous month with sales. A product's volume effect is its change in units at
    the base month's net price per unit.
    """
    monthly_sales = materialize(
        valid_lines.groupBy(
            "product_id", trunc("order_date", "month").alias("month")
        ).agg(
            F.sum("quantity").alias("units"), sum_money("net_revenue").alias("revenue")
        )
    )
    month_window = Window.orderBy("month")
    months = (
        monthly_sales.select("month")
        .distinct()
        .withColumn("next_month", lead("month").over(month_window))
        .withColumn("has_base", row_number().over(month_window) > 1)
    )
    sales_with_months = monthly_sales.join(months, "month")
    current = sales_with_months.filter("has_base").select(
        "product_id", "month", "units", "revenue"
    )
    base = sales_with_months.dropna(subset="next_month").selectExpr(
        "product_id",
        "next_month AS month",
        "units AS base_units",
        "revenue AS base_revenue",
    )
    units_change = col("units") - col("base_units")
    volume_effect = divide_to_cents(
        units_change * col("base_revenue"), col("base_units")
    )
    return (
        current.join(base, ["product_id", "month"], "full")
        .groupBy(format_year_month("month").alias("sales_month"))
        .agg(
            sum_money(zero_if_null("revenue") - zero_if_null("base_revenue")).alias(
                "revenue_change"
            ),
            sum_money(zero_if_null(volume_effect)).alias("volume_effect"),
            sum_money(
                zero_if_null(expr("revenue - base_revenue") - volume_effect)
            ).alias("price_effect"),
            sum_money_if(isnull("base_revenue"), "revenue").alias("gained_revenue"),
            sum_money_if(isnull("revenue"), "base_revenue").alias("lost_revenue"),
        )
    )


def compute_restatements(model: SalesModel, cutoff: datetime) -> DataFrame:
    """Compare monthly valid revenue and order counts just before ``cutoff`` with current values."""
    loaded_before_cutoff = col("loaded_at") < lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    as_of_model = SalesModel(
        lambda feed: model.staged(feed).filter(loaded_before_cutoff), model.rules
    )

    def aggregate_by_month(lines: DataFrame, suffix: str) -> DataFrame:
        return lines.groupBy(trunc("order_date", "month").alias("month")).agg(
            sum_money("net_revenue").alias(f"revenue_{suffix}"),
            count_distinct("order_id").alias(f"orders_{suffix}"),
        )

    joined = aggregate_by_month(as_of_model.valid_lines, "then").join(
        aggregate_by_month(model.valid_lines, "now"), "month", "full"
    )
    prior_revenue = zero_if_null("revenue_then")
    current_revenue = zero_if_null("revenue_now")
    return joined.select(
        format_year_month("month").alias("sales_month"),
        prior_revenue.alias("revenue_then"),
        current_revenue.alias("revenue_now"),
        (current_revenue - prior_revenue).cast(TOTAL_TYPE).alias("restatement"),
        zero_if_null("orders_then").alias("orders_then"),
        zero_if_null("orders_now").alias("orders_now"),
    )


def _fill_missing_days(daily_revenue: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add a zero-revenue row for each category and calendar day without sales.

    Each row is exploded over the gap that follows it. A category's first row also covers the gap
    from the start of the calendar.
    """
    category_window = Window.partitionBy("category").orderBy("full_date")
    calendar_bounds = calendar.agg(
        expr("struct(min(full_date) AS first, max(full_date) AS last)")
    ).scalar()
    is_first_row = row_number().over(category_window) == 1
    date_ranges = daily_revenue.withColumn("span", calendar_bounds).withColumns(
        {
            "first": when(is_first_row, col("span.first")).otherwise(col("full_date")),
            "last": coalesce(lead("full_date").over(category_window) - 1, "span.last"),
        }
    )
    days = date_ranges.withColumn("day", explode(sequence("first", "last")))
    revenue = zero_if_null(when(col("day") == col("full_date"), col("net_revenue")))
    return days.select(
        "category", col("day").alias("full_date"), revenue.alias("net_revenue")
    )
