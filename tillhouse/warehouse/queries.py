"""Queries that return the warehouse tables and marts for a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.warehouse import marts
from tillhouse.warehouse.model import open_model


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order, standardised and typed, with blanks filled in."""
    return open_model(spark, data_dir).orders


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's latest version, if it has an order id and a positive quantity."""
    return open_model(spark, data_dir).items


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's attributes from their latest order."""
    return open_model(spark, data_dir).customers


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's attributes from its latest line with a matching order."""
    return open_model(spark, data_dir).products


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, covering every day from the first order to the last."""
    return open_model(spark, data_dir).calendar


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line that matches an order, with its gross revenue, discount and net revenue."""
    return open_model(spark, data_dir).fact


def sales_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line-level mart: fact rows with calendar, customer and product attributes."""
    return open_model(spark, data_dir).sales


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer mart: activity, lifetime value, order value and purchase frequency."""
    return open_model(spark, data_dir).customer_kpis


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, lifespan and monthly frequency, using only orders."""
    return marts.compute_customer_activity(open_model(spark, data_dir).orders)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's net revenue from valid sales, in total and per valid order."""
    model = open_model(spark, data_dir)
    return marts.add_customer_lifetime_value(
        model.valid_lines, model.customers.select("customer_id")
    )
