"""Test the cleaning rules, star schema and marts against hand-computed results."""

from datetime import date
from decimal import Decimal

from tests.builders import EARLY, LATE, line, build_sales_model, order
from tillhouse.rules import Rules


def pairs(df, key_col, value_col) -> dict:
    return dict(df.select(key_col, value_col).collect())


def test_deduplication_keeps_latest_load_and_breaks_ties_by_greatest_values(spark):
    orders = [
        order("1", status="shipped", loaded_at=EARLY),
        order(" 1 ", status="Returned", loaded_at=LATE),
        order("2", customer_id=None, status="shipped"),
        order("2", customer_id="", status="cancelled"),
        order("002"),
        order("  "),
        order(None),
    ]
    statuses = pairs(build_sales_model(spark, orders).orders, "order_id", "status")
    assert statuses == {"1": "returned", "2": "cancelled", "002": "delivered"}


def test_record_is_dropped_when_latest_version_is_invalid(spark):
    orders = [order("1"), order("1", order_date="2024-02-30", loaded_at=LATE)]
    lines = [
        line("1", "1"),
        line("1", "1", quantity="0", loaded_at=LATE),
        line("2", " "),
    ]
    model = build_sales_model(spark, orders, lines)
    assert model.orders.isEmpty() and model.items.isEmpty()


def test_blanks_get_defaults_and_malformed_numbers_become_zero(spark):
    blank_order = order(
        "1", customer_id=" 7", email=" ", segment=None, status="", first_name=None
    )
    malformed_fields = {"signup_date": "soon", "discount_pct": "SAVE10"}
    model = build_sales_model(
        spark,
        [blank_order | malformed_fields],
        [line("1", "1", category="", unit_price="9,99")],
    )
    clean_order = model.orders.first()
    clean_item = model.items.first()
    assert clean_order.email == "cliente_7@sindatos.com"
    assert (clean_order.segment, clean_order.status) == ("sin segmento", "desconocido")
    assert (
        clean_order.first_name,
        clean_order.signup_date,
        clean_order.discount_pct,
    ) == (None, None, 0)
    assert (clean_item.category, clean_item.unit_price) == ("sin categoría", 0)


def test_dimensions_take_all_attributes_from_the_latest_row(spark):
    orders = [
        order("9", city=None, segment="Trade", status="cancelled"),
        order("10", segment="Plus"),
        order("99", segment="Starter", order_date="2024-01-14", loaded_at=LATE),
    ]
    lines = [
        line("9", "10", unit_price="0"),
        line("10", "9"),
        line("99", "99"),
        line("5", "unknown", product_id="2"),
    ]
    model = build_sales_model(spark, orders, lines)
    assert pairs(model.customers, "segment", "city") == {"Trade": None}
    assert pairs(model.products, "product_id", "unit_price") == {"1": 0}


def test_calendar_has_no_gaps(spark):
    orders = [order("1", order_date="2024-02-28"), order("2", order_date="2024-03-01")]
    days = sorted(build_sales_model(spark, orders).calendar.collect())
    assert [day.date_id for day in days] == [20240228, 20240229, 20240301]
    assert days[1][1:] == (date(2024, 2, 29), 2024, 1, 2, "February", 29, "Thursday")


def test_gross_discount_and_net_amounts_are_rounded_separately(spark):
    lines = [line("1", "1", unit_price="28.50"), line("2", "1", unit_price="-10.10")]
    fact_df = build_sales_model(spark, [order("1", discount_pct="5")], lines).fact
    amounts = fact_df.select(
        "gross_revenue", "discount_amount", "net_revenue"
    ).collect()
    formatted_amounts = {" ".join(map(str, row)) for row in amounts}
    assert formatted_amounts == {"28.50 1.43 27.08", "-10.10 -0.51 -9.60"}


def test_mart_retains_sales_without_customer_or_product_id(spark):
    model = build_sales_model(
        spark, [order("1", customer_id=None)], [line("1", "1", product_id=None)]
    )
    (sale,) = model.sales.collect()
    assert (sale.customer_id, sale.product_id, sale.net_revenue) == ("", "", 10)


def test_customer_kpis_count_all_orders_but_sum_only_valid_lines(spark):
    orders = [
        order("1", order_date="2024-01-01"),
        order("2", order_date="2024-01-05", status="refunded"),
        order("3", order_date="2024-01-08", status="devuelto"),
        order("4", order_date="2024-01-08"),
        order("5", customer_id="2", status="cancelled"),
    ]
    lines = [line("1", "1"), line("2", "1"), line("3", "2", unit_price="0.01")]
    customer_kpis_df = build_sales_model(
        spark, orders, [*lines, line("4", "3"), line("5", "5")]
    ).customer_kpis
    kpis_by_customer = {
        row.customer_id: (row.total_orders, *row[-4:])
        for row in customer_kpis_df.collect()
    }
    assert kpis_by_customer["1"] == (
        4,
        7,
        Decimal("20.01"),
        Decimal("10.01"),
        Decimal("17.14"),
    )
    assert kpis_by_customer["2"] == (1, 0, 0, None, None)


def test_custom_rules_override_invalid_statuses_and_defaults(spark):
    rules = Rules.from_dict(
        {"invalid_statuses": ["refunded"], "default_segment": "none"}
    )
    orders = [order("1", status="refunded"), order("2", status="cancelled", segment="")]
    model = build_sales_model(spark, orders, [line("1", "1"), line("2", "2")], rules)
    assert pairs(model.sales, "order_id", "is_valid_sale") == {"1": 0, "2": 1}
    assert pairs(model.customer_kpis, "segment", "lifetime_value") == {"none": 10}
