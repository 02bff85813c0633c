"""Repeat purchase propensity and future customer value models.

Both models train on historical customer snapshots taken at multiples of the horizon before the
cutoff, back to the first sale. Each snapshot is labelled with activity in the following horizon.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    date_sub,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    when,
)

from tillhouse.functions.numbers import sum_money_if, zero_if_null
from tillhouse.operators.rows import drop_missing_keys
from tillhouse.sources.scratch import materialize

QUARTER_DAYS = 91
# Pseudocount, in orders, that shrinks a customer's mean order value towards the global mean.
PRIOR_ORDERS = 3
DEFAULT_PROBABILITY = 0.5


def repeat_purchase_propensity(
    valid_lines: DataFrame, cutoff: date, horizon_days: int = QUARTER_DAYS
) -> DataFrame:
    """Return each existing customer's purchase probability and actual outcome over the horizon."""
    bought_again = (col("next_orders") > 0).cast("int")
    snapshots = build_snapshots(valid_lines, cutoff, horizon_days).withColumn(
        "bought_again", bought_again
    )
    training, current = _split_at_cutoff(snapshots, cutoff)
    if training.isEmpty():
        scored = current
        probability = lit(DEFAULT_PROBABILITY)
    else:
        regression = LogisticRegression(
            labelCol="bought_again", family="binomial", regParam=1e-3, tol=1e-5
        )
        scored = regression.fit(training).transform(current)
        probability = vector_to_array(col("probability"))[1]
    output_columns = "customer_id", "past_orders", "recency_days", "bought_again"
    return scored.select(*output_columns, probability.alias("probability"))


def future_customer_value(
    valid_lines: DataFrame, cutoff: date, horizon_days: int = QUARTER_DAYS
) -> DataFrame:
    """Return each existing customer's predicted and actual net revenue over the horizon.

    The prediction is the order count from a Poisson regression times the mean order value.
    """
    training, current = _split_at_cutoff(
        build_snapshots(valid_lines, cutoff, horizon_days), cutoff
    )
    if training.filter("next_orders > 0").isEmpty():
        scored = current
        predicted_orders = (
            col("past_orders") * horizon_days / (col("tenure_days") + horizon_days)
        )
    else:
        regression = GeneralizedLinearRegression(
            labelCol="next_orders", family="poisson", regParam=1e-3, tol=1e-3
        )
        scored = regression.fit(training).transform(current)
        # Cap the prediction: the log link can give extreme values with very few training customers.
        predicted_orders = least("prediction", col("past_orders") * horizon_days)
    past_spend = greatest(col("past_value"), lit(0))
    global_mean = current.agg(
        F.sum(past_spend).cast("double") / F.sum("past_orders")
    ).scalar()
    order_value = (past_spend + global_mean * PRIOR_ORDERS) / (
        col("past_orders") + PRIOR_ORDERS
    )
    return scored.select(
        "customer_id",
        "past_value",
        col("next_value").alias("actual_value"),
        (predicted_orders * order_value).alias("predicted_value"),
    )


def build_snapshots(
    valid_lines: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Aggregate past orders and next-horizon orders per customer and ``as_of`` date."""
    # Each day feeds the label of the snapshot whose horizon contains it, and features of later ones.
    max_lookback = ceil(datediff(lit(cutoff), "order_date") / horizon_days).cast("int")
    daily_orders = (
        drop_missing_keys(valid_lines, "customer_id")
        .filter(col("order_date") < cutoff + timedelta(horizon_days))
        .groupBy("customer_id", "order_date")
        .agg(
            count_distinct("order_id").alias("orders"),
            F.sum("net_revenue").alias("value"),
        )
        .withColumn("back", explode(sequence(lit(0), max_lookback)))
        .withColumn("as_of", date_sub(lit(cutoff), col("back") * horizon_days))
        .withColumn("age", datediff("as_of", "order_date"))
    )
    age, orders = col("age"), col("orders")
    is_past = age > 0
    in_horizon = age.between(1 - horizon_days, 0)

    def sum_decayed_orders(decay_days: int) -> Column:
        return F.sum(when(is_past, orders * exp(-age / decay_days)))

    snapshots = daily_orders.groupBy("customer_id", "as_of").agg(
        F.sum(when(is_past, orders)).alias("past_orders"),
        sum_money_if(is_past, "value").alias("past_value"),
        F.min(when(is_past, age)).alias("recency_days"),
        F.max(age).alias("tenure_days"),
        sum_decayed_orders(90).alias("orders_this_quarter"),
        sum_decayed_orders(365).alias("orders_this_year"),
        zero_if_null(F.sum(when(in_horizon, orders))).alias("next_orders"),
        sum_money_if(in_horizon, "value").alias("next_value"),
    )
    return materialize(snapshots.dropna(subset="past_orders"))


def _split_at_cutoff(snapshots: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Assemble a ``features`` vector and split into snapshots before and at the cutoff."""
    count_columns = "past_orders recency_days tenure_days orders_this_quarter orders_this_year".split()
    features = {f"log_{name}": log1p(name) for name in count_columns}
    features["silent_share"] = col("recency_days") / col("tenure_days")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    assembled = assembler.transform(snapshots.withColumns(features))
    return assembled.filter(col("as_of") < cutoff), assembled.filter(
        col("as_of") == cutoff
    )
