"""Daily demand forecast per category: its recent level times the global weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, median, sequence, when

from tillhouse.functions.numbers import zero_if_null
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.marts import aggregate_sales_by_product


def forecast_category_demand(
    valid_lines: DataFrame,
    products: DataFrame,
    start: date,
    horizon_days: int = 28,
    level_weeks: int = 4,
    seasonality_weeks: int = 52,
) -> DataFrame:
    """Forecast daily units from ``start``, alongside actuals and a naive last-week baseline.

    The level is the deseasonalised median over the last ``level_weeks``, which is robust to
    promotions and bulk orders. Weekly seasonality is pooled across all categories over the last
    ``seasonality_weeks``, because small categories have too little data to estimate their own.
    """
    daily_sales = materialize(
        aggregate_sales_by_product(
            valid_lines, products, col("order_date").alias("full_date")
        )
        .groupBy("category", "full_date")
        .agg(F.sum("quantity").alias("units"))
    )
    is_past = col("full_date") < start

    def in_last_weeks(weeks: int) -> Column:
        return is_past & (col("full_date") >= start - timedelta(weeks=weeks))

    # Apply add-one smoothing to each weekday so that no seasonal factor is 0.
    weekday = F.weekday("full_date")
    weekday_units = [
        zero_if_null(F.sum(when(weekday == day, col("units")))) + 1 for day in range(7)
    ]
    factors = array([7 * units / sum(weekday_units) for units in weekday_units])
    seasonality = (
        daily_sales.filter(in_last_weeks(seasonality_weeks)).agg(factors).scalar()
    )

    first_date = start - timedelta(weeks=level_weeks)
    last_date = start + timedelta(horizon_days - 1)
    grid = (
        daily_sales.filter(is_past)
        .select("category")
        .distinct()
        .withColumn("full_date", explode(sequence(lit(first_date), lit(last_date))))
        .join(daily_sales, ["category", "full_date"], "left")
        .withColumns(
            {
                "units": zero_if_null("units"),
                "weekday": weekday,
                "factor": seasonality[weekday],
            }
        )
    )
    level = median(col("units") / col("factor"))
    levels = grid.filter(is_past).groupBy("category").agg(level.alias("level"))
    last_week = grid.filter(in_last_weeks(1)).selectExpr(
        "category", "weekday", "units AS naive_units"
    )
    return (
        grid.filter(~is_past)
        .join(levels, "category")
        .join(last_week, ["category", "weekday"])
        .select(
            "category",
            "full_date",
            col("units").alias("actual_units"),
            "naive_units",
            (col("level") * col("factor")).alias("forecast_units"),
        )
    )
