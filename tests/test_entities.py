"""Tests for entity resolution on sales data with known duplicates. All customers are fictional."""

import random

import pytest

from tests.builders import line, build_sales_model, order
from tests.comparison import run_reference_sql, to_pandas
from tillhouse.analytics.entities import resolve_entities
from tillhouse.warehouse.model import open_model

COLUMNS = ("customer_id", "first_name", "last_name", "city", "email")
KNOWN_CUSTOMER_CASES = [
    ("typo1", "Quirin", "Zabaleta", "Aldea", "q1@a.example"),
    ("typo2", "QUIRÍN", "Zabaelta", "aldéa", "q2@a.example"),
    ("typo3", "Quirin", "Zabaleta", "Puerto", "q2@a.example"),
    ("spouse1", "Odile", "Marchetti", "Aldea", "home@a.example"),
    ("spouse2", "Bruno", "Marchetti", "Aldea", "home@a.example"),
    ("nameless1", "Ulrike", "Vantongeren", "Aldea", "u@a.example"),
    ("nameless2", None, "", None, "u@a.example"),
    ("apart1", "Xanthe", "Okonkwo", "Aldea", "none@a.example"),
    ("apart2", "Xanthe", "Okonkwo", "Puerto", "none@a.example"),
]


@pytest.fixture(scope="module")
def accounts(spark) -> dict:
    rng = random.Random(5)

    def generate_name() -> str:
        return "".join(rng.choices("abcdefghijklmnop", k=7))

    customers = [
        (f"other{n}", generate_name(), generate_name(), "Capital", "none@a.example")
        for n in range(1500)
    ]
    customers += [
        (f"common{n}", "Ana", "Sol", "Capital", f"{n}@a.example") for n in range(60)
    ]
    all_customers = [*customers, *KNOWN_CUSTOMER_CASES, ("", "No", "Id", "Aldea", "")]
    orders = [
        order(str(n), **dict(zip(COLUMNS, customer)))
        for n, customer in enumerate(all_customers)
    ]
    lines = [line(row["order_id"], row["order_id"]) for row in orders]
    result = resolve_entities(build_sales_model(spark, orders, lines)).collect()
    assert len(result) == len(customers) + len(KNOWN_CUSTOMER_CASES)
    return {row.customer_id: row for row in result}


def test_merges_only_known_duplicates(accounts):
    merged = {
        customer_id: row.entity_id
        for customer_id, row in accounts.items()
        if row.entity_id != customer_id
    }
    assert merged == {"typo2": "typo1", "typo3": "typo1", "nameless2": "nameless1"}


def test_entity_metrics_aggregate_all_linked_accounts(accounts):
    row = accounts["typo2"]
    assert (row.lifetime_value, row.entity_lifetime_value) == (10, 30)
    assert (row.entity_accounts, row.entity_orders) == (3, 3)


def test_entity_name_comes_from_account_with_non_empty_name(accounts):
    assert (accounts["nameless2"].first_name, accounts["typo2"].last_name) == (
        "Ulrike",
        "Zabaleta",
    )


def test_merging_edge_case_accounts_preserves_total_lifetime_value(spark, awkward_dir):
    result = to_pandas(resolve_entities(open_model(spark, awkward_dir)))
    mart = run_reference_sql(awkward_dir, "customer_kpis").query("customer_id != ''")
    assert sorted(result.customer_id) == sorted(mart.customer_id)
    entities = result[result.customer_id == result.entity_id]
    assert entities.entity_accounts.sum() == len(mart) > len(entities)
    assert entities.entity_lifetime_value.sum() == mart.lifetime_value.sum()
