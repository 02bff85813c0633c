"""Approximate metrics from bounded-size sketches, for when exact aggregation is expensive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    desc,
    explode,
    floor,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
    year,
)

from tillhouse.functions.dates import format_year_month
from tillhouse.functions.numbers import sum_money
from tillhouse.operators.heavy_hitters import find_heavy_hitters
from tillhouse.operators.joins import skew_join
from tillhouse.operators.rows import drop_missing_keys
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Table
from tillhouse.warehouse.marts import add_product_category

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

VOLUME_SKETCHES = Table("sales_volume_sketches", key=("sales_month", "category"))
DISTINCT_COUNT_COLUMNS = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_id",
}


def build_volume_sketches(valid_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sum units and build order, customer and product HLL sketches per month and category."""
    sketches = [
        _build_sketch(column).alias(name)
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    ]
    return (
        add_product_category(valid_lines, products)
        .groupBy(format_year_month("order_date").alias("sales_month"), "category")
        .agg(F.sum("quantity").alias("units"), *sketches)
    )


def roll_up_volume(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month and category, per month, per category and in total."""
    grains = lit(["month_category", "month", "category", "total"])
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in DISTINCT_COUNT_COLUMNS
    ]
    totals = sketches.cube("sales_month", "category").agg(
        F.sum("units").alias("units"), *estimates, grains[grouping_id()].alias("grain")
    )
    return totals.select("grain", *totals.drop("grain").columns)


def active_customers(
    orders: DataFrame, calendar: DataFrame, window_sizes: tuple[int, ...] = (30, 365)
) -> DataFrame:
    """Return daily order counts and approximate distinct customers over trailing N-day windows."""
    customer_orders = drop_missing_keys(orders, "customer_id").selectExpr(
        "order_date full_date", "customer_id"
    )
    # Every window start and end date needs a sketch, even an empty one before the calendar begins.
    date_offsets = calendar.withColumn(
        "back", explode(lit([0, *(size - 1 for size in window_sizes)]))
    )
    daily_sketches = (
        date_offsets.selectExpr(
            "full_date - back AS full_date", "back = 0 AS in_calendar"
        )
        .unionByName(customer_orders, allowMissingColumns=True)
        .groupBy("full_date")
        .agg(
            bool_or("in_calendar").alias("in_calendar"),
            count("customer_id").alias("day_orders"),
            _build_sketch("customer_id").alias("sketch"),
        )
    )
    daily_sketches = materialize(daily_sketches)
    result = daily_sketches.filter("in_calendar").select("full_date", "day_orders")
    for size in window_sizes:
        estimates = _estimate_rolling_distinct(daily_sketches, size).toDF(
            "full_date", f"approx_customers_{size}d"
        )
        result = result.join(estimates, "full_date")
    return result


def estimate_order_value_quantiles(
    valid_lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per current segment and year."""
    orders = valid_lines.groupBy(
        "order_id", "customer_id", year("order_date").alias("year")
    ).agg(sum_money("net_revenue").alias("value"))
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "value", list(probabilities.values()), QUANTILE_ACCURACY
    )
    min_value = F.min("value")
    max_value = F.max("value")
    # Clamp to the exact range: the sketch stores doubles, so very large amounts can fall outside.
    estimates = [
        greatest(min_value, least(max_value, quantiles[index])).alias(name)
        for index, name in enumerate(probabilities)
    ]
    return (
        skew_join(orders, customers, "customer_id")
        .groupBy("segment", "year")
        .agg(
            count("*").alias("total_orders"),
            min_value.alias("min_value"),
            *estimates,
            max_value.alias("max_value"),
        )
    )


def estimate_best_sellers(
    valid_lines: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find all products with at least ``min_share`` of a year's units.

    May include false positives whose share is up to ``max_error`` below the threshold.
    """
    units = valid_lines.select(year("order_date"), "product_id", "quantity")
    heavy_hitters = find_heavy_hitters(
        units.toDF("group", "item", "weight"), min_share, max_error
    )
    return heavy_hitters.toDF("year", "product_id", "approx_units", "year_units")


def _build_sketch(id_column: str) -> Column:
    """Build an HLL sketch of non-null ids, hashed first because sketches ignore empty strings."""
    return hll_sketch_agg(
        when(isnotnull(id_column), xxhash64(id_column)), SKETCH_PRECISION
    )


def _estimate_rolling_distinct(
    daily_sketches: DataFrame, window_size: int
) -> DataFrame:
    """Estimate distinct counts over trailing ``window_size`` days from a gapless daily ``sketch``.

    Dates are partitioned into blocks of ``window_size`` days, so each window is a suffix of one
    block plus a prefix of the next. Running unions in both directions compute these with constant
    work per day.
    """
    block_window = Window.partitionBy(floor(unix_date("full_date") / window_size))
    running_unions = daily_sketches.select(
        "full_date",
        hll_union_agg("sketch")
        .over(block_window.orderBy("full_date"))
        .alias("up_to_here"),
        hll_union_agg("sketch")
        .over(block_window.orderBy(desc("full_date")))
        .alias("from_here"),
    )
    partial_sketches = running_unions.selectExpr(
        f"stack(2, full_date, up_to_here, full_date + {window_size - 1}, from_here) AS (last_day, sketch)"
    )
    return partial_sketches.groupBy("last_day").agg(
        hll_sketch_estimate(hll_union_agg("sketch"))
    )
