"""Analytics tests on a dataset small enough to verify by hand.

Valid sales: A buys 2 pans at 10 in January, then 3 pans at 12 and a ball at 4 in April. B buys a
kite at 20 in January and C a pan at 8 in April. D's February order has a final status of returned.
"""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.builders import EARLY, MIDDLE, line, build_sales_model, order, write_tables
from tests.comparison import assert_same_rows, collect_rows
from tillhouse.catalog import get_all_queries
from tillhouse.feeds import ORDER_ITEMS, ORDERS
from tillhouse.quality.cleaning_audit import QUARANTINE_TABLES, quarantine
from tillhouse.sources.store import Store


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    def build_order_version(status: str, hours: int) -> dict:
        loaded_at = MIDDLE + timedelta(hours=hours)
        fields = {"customer_id": "D", "order_date": "2024-02-29", "country": None}
        return order("5", status=status, loaded_at=loaded_at, **fields)

    orders = [
        order(
            "1",
            customer_id="A",
            order_date="2024-01-10",
            status="shipped",
            loaded_at=EARLY,
        ),
        order("1", customer_id="A", order_date="2024-01-10"),
        order("2", customer_id="A", order_date="2024-04-30"),
        order("3", customer_id="B", order_date="2024-01-31"),
        order("4", customer_id="C", order_date="2024-04-30", segment="Basic"),
        *map(
            build_order_version,
            ("shipped", " Shipped", "delivered", "returned"),
            (0, 5, 10, 34),
        ),
        build_order_version("delivered", 34),
    ]
    lines = [
        line("1", "1", product_id="pan", quantity="2"),
        line("2", "2", product_id="pan", quantity="3", unit_price="12"),
        line("3", "2", product_id="ball", category="Toys", unit_price="4"),
        line("4", "3", product_id="kite", category="Toys", unit_price="20"),
        line("5", "4", product_id="pan", unit_price="8"),
        line("6", "5", product_id="pan", unit_price="12"),
    ]
    selections = [
        {"selection_id": 1, "segments": []},
        {"selection_id": 2, "categories": ["Toys", "Toys", None, "kitchen"]},
        {
            "selection_id": 3,
            "categories": ["Toys", "Kitchen"],
            "countries": ["NORTE", None],
        },
        {"selection_id": 4, "countries": [None]},
    ]
    tables = {
        "stg_orders": orders,
        "stg_order_items": lines,
        "report_selections": selections,
    }
    data_dir = write_tables(tmp_path_factory.mktemp("shop"), **tables)
    return lambda name: get_all_queries()[name](spark, data_dir)


def test_tied_customers_get_equal_rfm_scores(ask):
    assert sorted(ask("rfm_scores").collect()) == [
        ("A", 0, 2, 60, 2, 4, 4),
        ("B", 90, 1, 20, 1, 1, 2),
        ("C", 0, 1, 8, 2, 1, 1),
    ]


def test_cohorts_skip_months_without_sales(ask):
    assert sorted(ask("cohort_retention").collect()) == [
        ("2024-01", 0, 2, 2, 1.0, 40, 40),
        ("2024-01", 3, 2, 1, 0.5, 40, 80),
        ("2024-04", 0, 1, 1, 1.0, 8, 8),
    ]


def test_revenue_bridge_compares_with_previous_month_with_sales(ask):
    # Volume: 2 more pans at January's price of 10. Price: +4. New product: ball. Lost: kite.
    assert ask("monthly_revenue_bridge").collect() == [("2024-04", 8, 20, 4, 4, 20)]


def test_status_transitions_deduplicate_repeated_statuses_and_tied_load_times(ask):
    assert sorted(ask("order_status_transitions").collect()) == [
        ("delivered", "returned", 1, 1, 24.0),
        ("shipped", "delivered", 2, 2, 365.0),
    ]


def test_cube_distinguishes_null_country_from_rollup_and_counts_distinct_orders(ask):
    cube = (
        ask("slicer_cube")
        .filter("rolled_up IN (23, 27, 31)")
        .drop("segment", "year", "status")
    )
    assert set(cube.collect()) == {
        (23, None, None, 12, 1, 12.0, 1.0),
        (23, "NORTE", None, 88, 4, 22.0, 0.0),
        (27, None, "Kitchen", 76, 4, 19.0, 0.25),
        (27, None, "Toys", 24, 2, 12.0, 0.0),
        (31, None, None, 100, 5, 20.0, 0.2),
    }


def test_empty_filters_match_all_rows_and_null_values_match_none(ask):
    assert sorted(ask("sliced_executive_cards").collect()) == [
        (1, 100, 5, 20.0, 0.2),
        (2, 24, 2, 12.0, 0.0),
        (3, 88, 4, 22.0, 0.0),
        (4, None, 0, None, None),
    ]


def test_each_chart_sums_to_selection_revenue(ask):
    january = date(2024, 1, 1)
    april = date(2024, 4, 1)
    charts = (
        ask("sliced_report_charts")
        .filter("selection_id IN (2, 4)")
        .drop("selection_id")
    )
    assert set(charts.collect()) == {
        ("year", None, january, Decimal("24.00")),
        *[("quarter", None, january, 20), ("quarter", None, april, 4)],
        *[("month", None, january, 20), ("month", None, april, 4)],
        *[("day", None, date(2024, 1, 31), 20), ("day", None, date(2024, 4, 30), 4)],
        ("segment", "Plus", None, 24),
        *[("matrix", "Toys", january, 20), ("matrix", "Toys", april, 4)],
    }


def test_quarantine_preserves_all_raw_columns(spark, tmp_path):
    orders = {
        "missing_key": order(" ", city=" padded "),
        "superseded": order("1 ", email=None, loaded_at=EARLY),
        "bad_order_date": order("1", order_date="2024-02-30"),
    }
    lines = {
        "missing_order_id": line("1", "", quantity="0"),
        "bad_quantity": line("2", "1", quantity="0"),
    }
    model = build_sales_model(
        spark, [*orders.values(), order("2")], [*lines.values(), line("3", "2")]
    )
    quarantine(model, Store(spark, tmp_path))
    for feed, rejected in ((ORDERS, orders), (ORDER_ITEMS, lines)):
        expected = [row | {"reason": reason} for reason, row in rejected.items()]
        assert_same_rows(
            collect_rows(Store(spark, tmp_path).read(QUARANTINE_TABLES[feed])), expected
        )
