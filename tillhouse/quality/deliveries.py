"""Late-arrival and status-transition reports for staged orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    equal_null,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from tillhouse.feeds import ORDERS
from tillhouse.functions.dates import format_year_month
from tillhouse.functions.numbers import zero_if_null, safe_divide
from tillhouse.operators.ranking import quantile, value_counts
from tillhouse.operators.rows import drop_consecutive_duplicates, keep_latest
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.warehouse.cleaning import clean_status, filter_keyed_versions

SECONDS_PER_HOUR = 3600


def late_arrival_lag(
    staged: DataFrame, orders: DataFrame, on_time_days: int = 1
) -> DataFrame:
    """Summarize the lag in days from order date to first load, per order month."""
    by_order = filter_keyed_versions(staged, ORDERS).groupBy("order_id")
    lags = orders.join(
        by_order.agg(F.min("loaded_at").alias("first_load")), "order_id"
    ).select(
        format_year_month("order_date").alias("order_month"),
        datediff(col("first_load").cast("date"), "order_date").alias("lag"),
    )
    late_count = when(col("lag") > on_time_days, col("rows"))
    return (
        value_counts(lags, "lag", by=["order_month"])
        .groupBy("order_month")
        .agg(
            F.sum("rows").alias("total_orders"),
            zero_if_null(F.sum(late_count)).alias("late_orders"),
            quantile("lag", 50).alias("median_lag_days"),
            quantile("lag", 99).alias("p99_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )


def status_transitions(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the count and mean duration in hours of each order status transition."""
    latest_per_load = keep_latest(
        filter_keyed_versions(staged, ORDERS),
        ["order_id", "loaded_at"],
        ORDERS.attributes,
    )
    transitions = _find_status_changes(
        latest_per_load.select(
            "order_id", "loaded_at", clean_status(rules).alias("status")
        )
    )
    elapsed_seconds = (col("loaded_at") - col("previous.loaded_at")).cast(
        "decimal(20,6)"
    )
    return transitions.groupBy(
        col("previous.status").alias("from_status"), col("status").alias("to_status")
    ).agg(
        count("*").alias("transitions"),
        count_distinct("order_id").alias("total_orders"),
        safe_divide(F.sum(elapsed_seconds), count("*") * SECONDS_PER_HOUR).alias(
            "mean_hours"
        ),
    )


def _find_status_changes(statuses: DataFrame) -> DataFrame:
    """Pair the start of each run of identical statuses with the start of the ``previous`` run.

    An order can have any number of versions, so runs are first detected in daily window partitions.
    From a day's third run on, the previous run is known to have started that day. Only the first
    two runs and the last run of each day are passed to the window over the whole order.
    """
    run_start = struct("status", "loaded_at")
    day_window = Window.partitionBy("order_id", "day").orderBy("loaded_at")
    with_day = statuses.withColumn("day", col("loaded_at").cast("date"))
    runs = drop_consecutive_duplicates(with_day, day_window, "status").withColumns(
        {
            "previous": lag(run_start).over(day_window),
            "settled": row_number().over(day_window) > 2,
            "closes_day": lead("status").over(day_window).isNull(),
        }
    )
    order_window = Window.partitionBy("order_id").orderBy("loaded_at")
    boundary_transitions = (
        runs.filter("NOT settled OR closes_day")
        .withColumn("continues", equal_null("status", lag("status").over(order_window)))
        .filter("settled OR NOT continues")
        .withColumn("previous", lag(run_start).over(order_window))
        .filter("NOT settled AND previous IS NOT NULL")
    )
    return runs.filter("settled").unionByName(boundary_transitions.drop("continues"))
