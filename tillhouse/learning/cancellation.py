"""Cancellation and return risk prediction from features available at order time."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log, lower

from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.joins import skew_join
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.marts import flag_valid_sale

FEATURES = ["discount", "past_log_odds", "newness", "segment", "country"]
NUM_HASHED_FEATURES = 2**12
# Smooth each customer's history with pseudocounts of one voided order and five valid orders.
PRIOR_VOIDED, PRIOR_KEPT = 1, 5
DEFAULT_RISK = 0.5


def build_order_features(
    orders: DataFrame, cutoff: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the features and the ``is_invalid`` label for each order.

    Customer history covers orders from earlier days and uses only outcomes before the cutoff.
    It is pre-aggregated by day, so a high-volume customer needs at most one row per date.
    """
    labelled = flag_valid_sale(orders, rules).withColumn(
        "is_invalid", 1 - col("is_valid_sale")
    )
    before_cutoff = (col("order_date") < cutoff).cast("int")
    counts = {
        "placed": lit(1),
        "voided": before_cutoff * col("is_invalid"),
        "kept": before_cutoff * col("is_valid_sale"),
    }
    history_window = (
        Window.partitionBy("customer_id")
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    customer_history = (
        labelled.groupBy("customer_id", "order_date")
        .agg(*[F.sum(count).alias(name) for name, count in counts.items()])
        .withColumns(
            {name: zero_if_null(F.sum(name).over(history_window)) for name in counts}
        )
    )
    odds = (col("voided") + PRIOR_VOIDED) / (col("kept") + PRIOR_KEPT)
    return skew_join(labelled, customer_history, "customer_id", "order_date").select(
        "order_id",
        "order_date",
        "is_invalid",
        expr("least(greatest(discount_pct, 0), 100) / 10D").alias("discount"),
        log(odds).alias("past_log_odds"),
        (1 / (1 + col("placed"))).alias("newness"),
        lower("segment").alias("segment"),
        "country",
    )


def train(features: DataFrame, model_folder: str) -> None:
    """Fit a logistic regression model and save it to a new folder."""
    regression = LogisticRegression(
        labelCol="is_invalid", family="binomial", regParam=1e-2, tol=1e-5
    )
    regression.fit(_hash_features(features)).save(model_folder)


def score(features: DataFrame, model_folder: str) -> DataFrame:
    """Score each order with the saved model and add a ``risk`` column."""
    scored = LogisticRegressionModel.load(model_folder).transform(
        _hash_features(features)
    )
    return scored.withColumn("risk", vector_to_array(col("probability"))[1])


def predict_cancellation_risk(
    orders: DataFrame, cutoff: date, model_folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Train on orders before the cutoff and score the remaining orders."""
    features = materialize(build_order_features(orders, cutoff, rules))
    before_cutoff = col("order_date") < cutoff
    if features.filter(before_cutoff).isEmpty():
        scored = features.withColumn("risk", lit(DEFAULT_RISK))
    else:
        train(features.filter(before_cutoff), model_folder)
        scored = score(features.filter(~before_cutoff), model_folder)
    return scored.select("order_id", "order_date", "is_invalid", "risk")


def _hash_features(features: DataFrame) -> DataFrame:
    """Hash the features. No vocabulary is needed, so null and unseen values can be scored."""
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    return hasher.transform(features)
