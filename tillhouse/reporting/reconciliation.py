"""Reconciliation of dashboard metrics against KPIs computed from the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null

from tillhouse.functions.numbers import TOTAL_TYPE, divide_to_cents
from tillhouse.operators.rows import union_all
from tillhouse.reporting import kpis
from tillhouse.reporting.measures import aggregate_order_totals


def reconcile(
    lines: DataFrame, sales: DataFrame, customer_kpis: DataFrame
) -> DataFrame:
    """Compare six metrics between the validity-flagged fact rows and the marts.

    Net revenue, valid revenue and the cancellation percentage must match. Orders, order value and
    units can differ because the dashboard includes invalid sales.
    """
    fact_metrics = _compute_fact_metrics(lines).withColumnRenamed("value", "kpi_value")
    mart_metrics = _compute_mart_metrics(sales, customer_kpis).withColumnRenamed(
        "value", "report_value"
    )
    return fact_metrics.join(mart_metrics, "check_name").withColumns(
        {
            "difference": (col("report_value") - col("kpi_value")).cast(TOTAL_TYPE),
            "agrees": equal_null("report_value", "kpi_value"),
        }
    )


def _compute_fact_metrics(lines: DataFrame) -> DataFrame:
    valid_lines = lines.filter("is_valid_sale = 1")
    return union_all(
        [
            _unpivot_checks(
                kpis.revenue_summary(lines),
                net_revenue=col("total_net_revenue"),
                valid_revenue=col("net_revenue_valid_orders"),
            ),
            _unpivot_checks(
                kpis.cancellation_rate(lines),
                cancellation_pct=col("cancellation_rate_pct"),
            ),
            _unpivot_checks(
                kpis.sales_volume(valid_lines),
                orders=col("total_orders"),
                units=col("total_units_sold"),
            ),
            _unpivot_checks(
                kpis.average_order_value(valid_lines),
                order_value=col("average_order_value"),
            ),
        ]
    )


def _compute_mart_metrics(sales: DataFrame, customer_kpis: DataFrame) -> DataFrame:
    # Compute the card ratios from exact totals, since a double can round half a cent the wrong way.
    order_count = col("total_orders")
    return union_all(
        [
            _unpivot_checks(
                aggregate_order_totals(sales),
                net_revenue=col("net_revenue"),
                cancellation_pct=divide_to_cents(
                    col("invalid_orders") * 100, order_count
                ),
                orders=order_count,
                order_value=divide_to_cents(col("net_revenue"), order_count),
            ),
            _unpivot_checks(customer_kpis, valid_revenue=F.sum("lifetime_value")),
            _unpivot_checks(sales, units=F.sum("quantity")),
        ]
    )


def _unpivot_checks(df: DataFrame, **metrics: Column) -> DataFrame:
    """Unpivot metrics to ``check_name`` and ``value``. The metrics must evaluate to one row."""
    wide_df = df.select(
        [metric.cast(TOTAL_TYPE).alias(name) for name, metric in metrics.items()]
    )
    return wide_df.unpivot([], list(metrics), "check_name", "value")
