"""Customer acquisition, retention and spending metrics.

Lines are aggregated per customer and day or month before any window function, so even the most
active customer's window partition has at most one row per calendar day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    first,
    lag,
    lit,
    min_by,
    months_between,
    row_number,
    struct,
    trunc,
    when,
)

from tillhouse.functions.dates import format_year_month
from tillhouse.functions.numbers import TOTAL_TYPE, sum_money
from tillhouse.operators.ranking import quantile, value_counts
from tillhouse.operators.rows import drop_missing_keys
from tillhouse.sources.scratch import materialize

SCORE_LEVELS = 5


def cohort_retention(valid_lines: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    customer_months = (
        drop_missing_keys(valid_lines, "customer_id")
        .groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(F.sum("net_revenue").alias("net_revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohort_months = customer_months.groupBy("cohort", "month").agg(
        count("*").alias("active_customers"),
        sum_money("net_revenue").alias("net_revenue"),
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    cohort_size = first("active_customers").over(cohort_window)
    return cohort_months.select(
        format_year_month("cohort").alias("cohort_month"),
        months_between("month", "cohort").cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "net_revenue",
        F.sum("net_revenue")
        .over(cohort_window)
        .cast(TOTAL_TYPE)
        .alias("cumulative_net_revenue"),
    )


def compute_rfm_values(valid_lines: DataFrame) -> DataFrame:
    """Compute each customer's recency (as of the latest sale overall), order count and spend."""
    customer_totals = materialize(
        drop_missing_keys(valid_lines, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            count_distinct("order_id").alias("valid_orders"),
            sum_money("net_revenue").alias("lifetime_value"),
        )
    )
    last_sale_date = customer_totals.agg(F.max("last_order")).scalar()
    recency = datediff(last_sale_date, "last_order").alias("recency_days")
    return customer_totals.select(
        "customer_id", recency, "valid_orders", "lifetime_value"
    )


def rfm_scores(valid_lines: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the share of customers ranking strictly lower.

    Equal values get equal scores. Scores are monotonic in their metric, so twelve thresholds
    determine all of them without sorting the customers.
    """
    customers = compute_rfm_values(valid_lines)
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("valid_orders"),
        "value_score": col("lifetime_value"),
    }
    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    rows_below = col("running_rows") - col("rows")
    levels = range(1, SCORE_LEVELS)
    level_conditions = [
        rows_below * SCORE_LEVELS >= col("total_rows") * level for level in levels
    ]
    thresholds = dict(
        value_counts(unpivoted, "merit", by=["score"])
        .groupBy("score")
        .agg(
            array_compact(
                array([F.min(when(cond, col("merit"))) for cond in level_conditions])
            )
        )
        .take(len(metrics))
    )
    scores = {
        score: sum(
            (
                (metric >= threshold).cast("int")
                for threshold in thresholds.get(score, [])
            ),
            lit(1),
        )
        for score, metric in metrics.items()
    }
    return customers.withColumns(scores)


def compute_new_vs_returning_revenue(valid_lines: DataFrame) -> DataFrame:
    """Split monthly orders and revenue into first orders, repeat orders and unknown customers."""
    orders = valid_lines.groupBy("customer_id", "order_date", "order_id").agg(
        sum_money("net_revenue").alias("revenue")
    )
    customer_months = orders.groupBy(
        "customer_id", trunc("order_date", "month").alias("month")
    ).agg(
        count("*").alias("orders"),
        sum_money("revenue").alias("revenue"),
        min_by("revenue", struct("order_date", "order_id")).alias("opening_revenue"),
    )
    # In a customer's first month, the first order counts as new and the rest as returning.
    totals_by_kind = customer_months.withColumn(
        "is_first",
        col("month") == F.min("month").over(Window.partitionBy("customer_id")),
    ).selectExpr(
        "month",
        """inline(CASE
            WHEN customer_id = '' THEN array(('unknown' AS order_kind, orders, revenue))
            WHEN is_first THEN array(
                ('new' AS order_kind, 1 AS orders, opening_revenue AS revenue),
                ('returning' AS order_kind, orders - 1 AS orders,
                    revenue - opening_revenue AS revenue))
            ELSE array(('returning' AS order_kind, orders, revenue))
        END)""",
    )
    return (
        totals_by_kind.filter("orders > 0")
        .groupBy(format_year_month("month").alias("sales_month"), "order_kind")
        .agg(
            F.sum("orders").alias("total_orders"),
            count_if(col("order_kind") != "unknown").alias("customers"),
            sum_money("revenue").alias("net_revenue"),
        )
    )


def compute_repurchase_intervals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarise the days between each customer's consecutive order dates, by current segment."""
    order_dates = (
        drop_missing_keys(orders, "customer_id")
        .select("customer_id", "order_date")
        .distinct()
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    gap = datediff("order_date", lag("order_date").over(customer_window))
    gaps = (
        order_dates.withColumns(
            {"gap": gap, "first_gap": row_number().over(customer_window) == 2}
        )
        .dropna(subset="gap")
        .join(customers, "customer_id")
    )
    return (
        value_counts(gaps, "gap", ["segment"], count_if("first_gap").alias("customers"))
        .groupBy("segment")
        .agg(
            F.sum("customers").alias("repeat_customers"),
            F.sum("rows").alias("gaps"),
            (F.sum(col("gap") * col("rows")) / F.sum("rows")).alias("mean_days"),
            quantile("gap", 50).alias("median_days"),
            quantile("gap", 90).alias("p90_days"),
        )
    )
