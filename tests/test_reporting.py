"""Test KPIs and dashboard measures against hand-computed results and check their invariants."""

from decimal import Decimal

from pyspark.sql import functions as F

from tests.builders import line, build_sales_model, order
from tillhouse.reporting import kpis, queries
from tillhouse.reporting.measures import measures, slice_sales
from tillhouse.warehouse.model import open_model


def test_top_products_include_ties_and_are_sorted_by_rank(spark):
    units = {"a": 9, "b": 5, "c": 5, "d": 4}
    lines = [line(p, "1", product_id=p, quantity=str(n)) for p, n in units.items()]
    model = build_sales_model(spark, [order("1")], lines)
    top_products_df = kpis.top_products(model.valid_lines, model.products, ranks=2)
    assert [row[:2] for row in top_products_df.collect()] == [
        (1, "a"),
        (2, "b"),
        (2, "c"),
    ]


def test_growth_skips_months_without_sales_and_is_null_after_zero_revenue(spark):
    prices = {
        "2024-01-31": "30",
        "2024-03-01": "10",
        "2024-04-01": "0",
        "2024-05-01": "5",
    }
    orders = [order(day, order_date=day) for day in prices]
    lines = [line(day, day, unit_price=price) for day, price in prices.items()]
    monthly_rows = kpis.monthly_growth(
        build_sales_model(spark, orders, lines).valid_lines
    ).collect()
    assert [row.mom_growth_pct for row in monthly_rows] == [
        None,
        Decimal("-66.67"),
        -100,
        None,
    ]
    assert [row.cumulative_net_revenue for row in monthly_rows] == [30, 40, 40, 45]


def test_order_is_counted_once_per_category_and_once_in_total(spark):
    orders = [order("1"), order("2", status="returned")]
    lines = [
        line("1", "1"),
        line("2", "1", product_id="2", category="Toys"),
        line("3", "2"),
    ]
    sales_df = build_sales_model(spark, orders, lines).sales
    assert measures(sales_df).collect() == [(30, 2, 15.0, 0.5)]
    assert sorted(measures(sales_df, "category").collect()) == [
        ("Kitchen", 20, 2, 10.0, 0.5),
        ("Toys", 10, 1, 10.0, 0.0),
    ]
    assert measures(slice_sales(sales_df, status=["returned"], year=[])).first() == (
        10,
        1,
        10.0,
        1.0,
    )
    assert measures(slice_sales(sales_df, segment=[None])).first() == (
        None,
        0,
        None,
        None,
    )


def test_customer_and_monthly_valid_revenue_reconcile_with_total(spark, awkward_dir):
    total = queries.revenue_summary(spark, awkward_dir).first().net_revenue_valid_orders
    customer_kpis_df = open_model(spark, awkward_dir).customer_kpis
    assert customer_kpis_df.agg(F.sum("lifetime_value")).first()[0] == total
    assert (
        queries.monthly_growth(spark, awkward_dir).collect()[-1].cumulative_net_revenue
        == total
    )
