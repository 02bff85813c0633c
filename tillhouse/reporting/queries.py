"""KPI and dashboard queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from tillhouse.reporting import (
    dashboard,
    kpis,
    labels,
    measures,
    reconciliation,
    slicers,
)
from tillhouse.sources.datasets import read_selections
from tillhouse.warehouse.marts import (
    aggregate_sales_by_customer,
    aggregate_sales_by_product,
    add_product_category,
)
from tillhouse.warehouse.model import open_model
from tillhouse.warehouse.tables import CLEAN, DIM_PRODUCTS, FACT_SALES


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross revenue, discounts, net revenue and the net revenue of valid orders."""
    return kpis.revenue_summary(open_model(spark, data_dir).lines)


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average value of valid orders."""
    return kpis.average_order_value(open_model(spark, data_dir).valid_lines)


def sales_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, units sold and distinct product count for valid sales."""
    return kpis.sales_volume(open_model(spark, data_dir).valid_lines)


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of orders that were cancelled or returned."""
    return kpis.cancellation_rate(open_model(spark, data_dir).lines)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products in the top five ranks by valid units sold, including ties."""
    model = open_model(spark, data_dir)
    return kpis.top_products(model.valid_lines, model.products)


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid net revenue month by month, with its running total and growth."""
    return kpis.monthly_growth(open_model(spark, data_dir).valid_lines)


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile dashboard metrics against the KPIs, reporting matches and differences."""
    clean_model = open_model(spark, data_dir).sifting().sharing(*CLEAN.values())
    model = clean_model.sharing(FACT_SALES, DIM_PRODUCTS)
    return reconciliation.reconcile(model.lines, model.sales, model.customer_kpis)


def executive_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue, order count, average order value and the share of invalid orders."""
    return dashboard.executive_cards(open_model(spark, data_dir).lines)


def cards_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and orders by status, showing how much "valid" revenue is refunded or open."""
    by_status = measures.measures(
        open_model(spark, data_dir).lines, "status", "is_valid_sale"
    )
    return by_status.drop("invalid_order_share")


def sliced_executive_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline measures for each saved slicer selection."""
    model = open_model(spark, data_dir)
    lines = add_product_category(model.lines, model.products)
    return slicers.sliced_cards(
        lines, model.customers, read_selections(spark, data_dir)
    )


def sliced_report_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue trend, segment chart and category matrix for each saved selection."""
    model = open_model(spark, data_dir)
    lines = add_product_category(model.fact, model.products)
    return slicers.sliced_charts(
        lines, model.customers, read_selections(spark, data_dir)
    )


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of the headline measures over segment, country, category, year and status."""
    model = open_model(spark, data_dir)
    return slicers.slicer_cube(
        add_product_category(model.lines, model.products), model.customers
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue by year, quarter, month and day for drill-down."""
    return dashboard.revenue_trend(open_model(spark, data_dir).fact)


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue by current customer segment."""
    model = open_model(spark, data_dir)
    return dashboard.revenue_by_segment(
        aggregate_sales_by_customer(model.fact, model.customers)
    )


def category_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue by category and calendar month."""
    model = open_model(spark, data_dir)
    month = F.month("order_date").alias("month")
    return dashboard.category_month_matrix(
        aggregate_sales_by_product(model.fact, model.products, month)
    )


def category_month_matrix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue by category and month, with a separate row for each year."""
    model = open_model(spark, data_dir)
    periods = year("order_date").alias("year"), F.month("order_date").alias("month")
    sales = aggregate_sales_by_product(model.fact, model.products, *periods)
    return dashboard.category_month_matrix(sales, "year")


def product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by units ordered."""
    model = open_model(spark, data_dir)
    return dashboard.product_units(
        aggregate_sales_by_product(model.fact, model.products)
    )


def revenue_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue by current customer country and city."""
    model = open_model(spark, data_dir)
    return dashboard.revenue_by_geography(
        aggregate_sales_by_customer(model.fact, model.customers)
    )


def customer_value_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase frequency and lifetime value."""
    return dashboard.customer_value_frequency(open_model(spark, data_dir).customer_kpis)


def customer_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's name, segment, lifetime value and average order value."""
    return dashboard.customer_detail(open_model(spark, data_dir).customer_kpis)


def revenue_by_folded_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by segment, category, country and city, ignoring case and accents."""
    model = open_model(spark, data_dir)
    return labels.revenue_by_folded_labels(model.fact, model.customers, model.products)
