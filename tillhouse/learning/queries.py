"""Queries that run the models on a data folder and return forecasts alongside actual outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.customers import compute_rfm_values
from tillhouse.learning import (
    cancellation,
    categories,
    clusters,
    customer_outlook,
    demand,
    recommendations,
)
from tillhouse.sources.scratch import scratch_folder
from tillhouse.warehouse.model import open_model

CUTOFF = date(2026, 4, 1)
FORECAST_START = date(2026, 6, 1)


def cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the cancellation or return probability of each order on or after the cutoff."""
    model = open_model(spark, data_dir)
    model_folder = f"{scratch_folder(spark, 'cancellation')}/model"
    return cancellation.predict_cancellation_risk(
        model.orders, cutoff, model_folder, model.rules
    )


def repeat_purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each customer's purchase probability for the next quarter, to identify churn risk."""
    lines = open_model(spark, data_dir).valid_lines
    return customer_outlook.repeat_purchase_propensity(lines, cutoff)


def future_customer_value(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each customer's net revenue for the next quarter."""
    return customer_outlook.future_customer_value(
        open_model(spark, data_dir).valid_lines, cutoff
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into four clusters by recency, frequency and monetary value."""
    return clusters.cluster_customers(
        compute_rfm_values(open_model(spark, data_dir).valid_lines)
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten products that each customer has not yet purchased."""
    return recommendations.recommend(
        open_model(spark, data_dir).sifting().valid_lines, cutoff
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_START
) -> DataFrame:
    """Forecast daily units per category for the four weeks starting at the cutoff."""
    model = open_model(spark, data_dir)
    return demand.forecast_category_demand(model.valid_lines, model.products, cutoff)


def infer_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer categories from product names to fill missing values and detect misclassification."""
    model = open_model(spark, data_dir)
    return categories.infer_categories(model.products, model.rules)
