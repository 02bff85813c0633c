"""Test warehouse rebuilds, resumed runs, publishing and lookups on small feeds."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.builders import line, order, write_csv
from tests.comparison import assert_same_rows, read_exported_values, collect_rows
from tillhouse.feeds import ORDER_ITEMS, ORDERS
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.plans import lookups, publishing
from tillhouse.plans.layers import LAYERS
from tillhouse.plans.rebuild import RebuildStopped, rebuild
from tillhouse.rules import Rules
from tillhouse.sources.store import Store
from tillhouse.warehouse import star, tables
from tillhouse.warehouse.model import open_model


@pytest.fixture
def feeds(tmp_path) -> tuple[str, str]:
    orders = [
        order(str(n), customer_id=str(n % 2), order_date=f"2024-0{n}-10")
        for n in (1, 2, 3)
    ]
    write_csv(tmp_path / "orders" / "a.csv", ORDERS, orders)
    write_csv(tmp_path / "items" / "a.csv", ORDER_ITEMS, [line(n, n) for n in "123"])
    return str(tmp_path / "orders"), str(tmp_path / "items")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")


def collect_store_contents(store: Store) -> dict[str, list[dict]]:
    stored_dfs = {
        table.name: store.read(table) for layer in LAYERS.values() for table in layer
    }
    exported_dfs = {
        mart.view: publishing.import_mart(store, mart) for mart in publishing.MARTS
    }
    return {name: collect_rows(df) for name, df in (stored_dfs | exported_dfs).items()}


def test_rebuild_replaces_all_data_from_previous_run(spark, tmp_path, feeds, target):
    rebuild(spark, *feeds, target)
    write_csv(tmp_path / "orders" / "a.csv", ORDERS, [order("9", customer_id="9")])
    write_csv(
        tmp_path / "items" / "a.csv", ORDER_ITEMS, [line("9", "9", product_id="9")]
    )
    assert {row.row_count for row in rebuild(spark, *feeds, target).collect()} == {1}
    assert {
        len(rows) for rows in collect_store_contents(Store(spark, target)).values()
    } == {1}
    assert read_exported_values(target, "vw_sales_analysis", "order_id") == ["9"]
    assert read_exported_values(target, "vw_customer_kpis", "customer_id") == ["9"]
    assert spark.sql("SELECT product_id FROM vw_sales_analysis").collect() == [("9",)]
    assert spark.sql("SELECT customer_id FROM vw_customer_kpis").collect() == [("9",)]


def test_resume_reuses_completed_layers_and_matches_uninterrupted_run(
    spark, tmp_path, feeds, target
):
    rebuild(spark, *feeds, str(tmp_path / "uninterrupted"))
    with pytest.raises(RebuildStopped, match="star layer before fact_sales"):
        rebuild(
            spark, *feeds, target, should_stop=lambda table: table == tables.FACT_SALES
        )
    interrupted_store = Store(spark, target)
    assert interrupted_store.table_names() == []
    interrupted_store.resume_draft()
    assert tables.DIM_CUSTOMERS not in interrupted_store
    assert any(
        "dim_customers" in folder for folder in interrupted_store.obsolete_folders()
    )

    write_csv(tmp_path / "orders" / "must_not_be_loaded.csv", ORDERS, [order("9")])
    report_df = rebuild(spark, *feeds, target, resume=True)
    assert {row.layer for row in report_df.collect() if row.reused} == {
        "staging",
        "clean",
    }
    resumed_store = Store(spark, target)
    for table in (*LAYERS["staging"], *LAYERS["clean"]):
        assert resumed_store.folders(table) == interrupted_store.folders(table)
    expected = collect_store_contents(Store(spark, tmp_path / "uninterrupted"))
    for name, rows in collect_store_contents(resumed_store).items():
        assert_same_rows(rows, expected[name])


def test_resume_does_not_reuse_layers_when_rules_change(spark, feeds, target):
    with pytest.raises(RebuildStopped):
        rebuild(
            spark, *feeds, target, should_stop=lambda table: table in LAYERS["clean"]
        )
    report_df = rebuild(spark, *feeds, target, rules=Rules(("delivered",)), resume=True)
    assert not any(row.reused for row in report_df.collect())
    assert open_model(spark, target).valid_lines.isEmpty()


def test_key_violations_leave_committed_warehouse_unchanged(
    spark, feeds, target, monkeypatch
):
    original_fact_sales = star.fact_sales

    def build_invalid_fact(items, orders):
        fact_df = original_fact_sales(items, orders)
        return fact_df.union(fact_df.replace("1", "unknown", "product_id"))

    rebuild(spark, *feeds, target)
    expected = collect_store_contents(Store(spark, target))
    monkeypatch.setattr(star, "fact_sales", build_invalid_fact)
    with pytest.raises(ConstraintViolation) as exc_info:
        rebuild(spark, *feeds, target)
    assert exc_info.value.violations == {
        "fact_sales primary key": 3,
        "fact_sales keys missing from dim_products": 1,
    }
    for name, rows in collect_store_contents(Store(spark, target)).items():
        assert_same_rows(rows, expected[name])


def test_lookups_scan_only_matching_files(spark, feeds, target):
    rebuild(spark, *feeds, target)
    store = Store(spark, target)
    february_df = lookups.get_lines_between(store, date(2024, 2, 10), date(2024, 2, 29))
    assert [row.order_id for row in february_df.collect()] == ["2"]
    (file,) = february_df.inputFiles()
    assert pq.read_table(file, columns=["order_id"]).to_pylist() == [{"order_id": "2"}]
    assert lookups.get_latest_line(store).order_item_id == "3"
    assert lookups.get_lines_by_id(store, "customer_id", "1").count() == 2
