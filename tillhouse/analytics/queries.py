"""Query entry points that run each analysis against a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    customers,
    discounts,
    entities,
    estimates,
    history,
    identity,
    products,
    revenue,
)
from tillhouse.sources.store import create_scratch_store
from tillhouse.warehouse.model import open_model


def revenue_as_of_load(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Return monthly revenue as of a past load time, with restatements from later loads."""
    return revenue.compute_restatements(open_model(spark, data_dir), as_of)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment and address history."""
    return history.build_customer_history(open_model(spark, data_dir).orders)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history, with units sold per price period."""
    return history.build_product_price_history(open_model(spark, data_dir).fact)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue for each monthly cohort of first-time buyers."""
    return customers.cohort_retention(open_model(spark, data_dir).valid_lines)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(open_model(spark, data_dir).valid_lines)


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly revenue into first orders, repeat orders and unknown customers."""
    return customers.compute_new_vs_returning_revenue(
        open_model(spark, data_dir).valid_lines
    )


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics on the days between purchases for each customer segment."""
    model = open_model(spark, data_dir)
    return customers.compute_repurchase_intervals(model.orders, model.customers)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue, to set inventory priorities."""
    return products.assign_abc_classes(open_model(spark, data_dir).valid_lines)


def top_products_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products in the top five ranks per category and month, with their prior month rank."""
    model = open_model(spark, data_dir)
    return products.rank_by_category_month(model.valid_lines, model.products)


def discount_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discount cost and revenue net of returns per segment and discount rate."""
    model = open_model(spark, data_dir)
    return discounts.compute_discount_effectiveness(model.lines, model.customers)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress units per line on the discount rate for each category."""
    model = open_model(spark, data_dir)
    return discounts.fit_discount_response(model.valid_lines, model.products)


def rolling_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category, with rolling totals and a year-over-year comparison."""
    model = open_model(spark, data_dir)
    return revenue.compute_rolling_category_revenue(
        model.valid_lines, model.products, model.calendar
    )


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose revenue is far above or below the baseline for their weekday."""
    model = open_model(spark, data_dir)
    return revenue.detect_daily_anomalies(model.valid_lines, model.calendar)


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's revenue change into volume, price and assortment effects."""
    return revenue.compute_monthly_bridge(open_model(spark, data_dir).valid_lines)


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought together, with confidence and lift, for upselling."""
    return baskets.basket_pairs(open_model(spark, data_dir).valid_lines)


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent product itemsets as candidates for bundles."""
    return baskets.find_frequent_bundles(open_model(spark, data_dir).valid_lines)


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph to identify anchor products."""
    return baskets.product_centrality(open_model(spark, data_dir).valid_lines)


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-purchased products, as an alternative to catalogue categories."""
    return baskets.detect_product_communities(open_model(spark, data_dir).valid_lines)


def similar_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts by fuzzy name matching within each city."""
    return identity.find_similar_customer_pairs(open_model(spark, data_dir).customers)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by shared emails."""
    model = open_model(spark, data_dir)
    return identity.build_identity_groups(model.orders, model.rules)


def resolve_customer_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account to its resolved entity, with that entity's combined lifetime value."""
    return entities.resolve_entities(open_model(spark, data_dir))


def approx_sales_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per month and category, then roll up distinct counts from those alone."""
    model = open_model(spark, data_dir)
    store = create_scratch_store(spark, "sketches")
    sketches = estimates.build_volume_sketches(model.valid_lines, model.products)
    store.replace(estimates.VOLUME_SKETCHES, sketches)
    store.commit()
    return estimates.roll_up_volume(store.read(estimates.VOLUME_SKETCHES))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers over the trailing 30 and 365 days for each date."""
    model = open_model(spark, data_dir)
    return estimates.active_customers(model.orders, model.calendar)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value, to show skew the mean hides."""
    model = open_model(spark, data_dir)
    return estimates.estimate_order_value_quantiles(model.valid_lines, model.customers)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's best-selling products without exact counts for the whole catalogue."""
    return estimates.estimate_best_sellers(open_model(spark, data_dir).valid_lines)
