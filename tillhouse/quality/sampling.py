"""Deterministic stratified sampling of orders for manual audits against the source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, shiftright, xxhash64

from tillhouse.functions.dates import format_year_month
from tillhouse.operators.ranking import add_running_totals

# Each month's orders are sorted in 2^10 chunks, keyed by the leading bits of the hash.
CHUNK_BITS = 10


def draw_audit_sample(orders: DataFrame, percent: int = 2, seed: int = 0) -> DataFrame:
    """Sample exactly ``percent`` of each month's orders, rounded up, with sampling weights.

    Selects the orders with the smallest hash of seed and ID, so all are equally likely and the
    sample is independent of row order and retries.
    """
    hashed_orders = orders.select(
        "order_id",
        format_year_month("order_date").alias("order_month"),
        "status",
        "discount_pct",
        xxhash64(lit(seed), "order_id").alias("lot"),
        lit(1).alias("orders"),
    )
    sample_size = expr(f"(total_orders * {percent} + 99) div 100")
    sampled_orders = add_running_totals(
        hashed_orders,
        ["orders"],
        by=["order_month"],
        order=["lot", "order_id"],
        chunk=shiftright("lot", 64 - CHUNK_BITS),
        as_long_as=col("running_orders") <= sample_size,
    )
    return sampled_orders.select(
        "order_id",
        "order_month",
        "status",
        "discount_pct",
        col("total_orders").alias("month_orders"),
        (col("total_orders") / sample_size).alias("weight"),
    )
