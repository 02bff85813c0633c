"""Test that jobs avoid redundant scans of stored data."""

import json

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    EARLY,
    LATE,
    create_df,
    line,
    build_sales_model,
    order,
    write_csv,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.plans import logical_plan, count_scanned_rows, spy_on_parquet_writes
from tests.test_incremental import merge, build_store
from tillhouse.feeds import ORDERS
from tillhouse.sources.csv_feeds import SOURCE_FILE, read_feed
from tillhouse.sources.sorted_files import BOUNDS_FILE, POSITION_COLUMN, write_sorted
from tillhouse.sources.store import Store
from tillhouse.warehouse import tables
from tillhouse.warehouse.staging import append_staged


@pytest.mark.parametrize("keep", ["true", "false"])
def test_write_sorted_records_exact_bounds_without_rescanning(
    spark, tmp_path, monkeypatch, keep
):
    monkeypatch.setattr("tillhouse.sources.sorted_files.ROWS_PER_FILE", 400)
    session = spark.newSession()
    session.conf.set("parquet.block.size", "1024")
    # Synthetic edge-case IDs.
    ids = [
        None,
        "",
        " 7",
        "7",
        "é",
        "\uffff" * 200,
        "\U0001f600" * 200,
        *map(str, range(900)),
    ]
    df = (
        create_df(session, [(key,) for key in ids], "order_id").coalesce(1).filter(keep)
    )
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    initial_job_count = get_job_count()
    write_sorted(df, "order_id", str(tmp_path / "run"), across_files=False)
    assert get_job_count() == initial_job_count + 1
    files = sorted((tmp_path / "run").glob("*.parquet"))
    positions_by_file = {
        path.name: pq.read_table(path)[POSITION_COLUMN].to_pylist() for path in files
    }
    expected = [
        [name, min(values), max(values)]
        for name, values in positions_by_file.items()
        if values
    ]
    assert json.loads((tmp_path / "run" / BOUNDS_FILE).read_text()) == expected


def test_staging_without_source_files_skips_source_file_scan(
    spark, tmp_path, monkeypatch
):
    scanned_counts = spy_on_parquet_writes(
        monkeypatch, lambda df: count_scanned_rows(df, "stg_orders"), SOURCE_FILE
    )
    build_store(spark, tmp_path, [], [order("1"), order("2")])
    assert scanned_counts and sum(scanned_counts) == 0


def test_append_skips_files_already_staged_by_full_load(spark, tmp_path):
    write_csv(tmp_path / "in" / "a.csv", ORDERS, [order("1")])
    orders_df = read_feed(spark, str(tmp_path / "in"), ORDERS, with_source=True)
    store = Store(spark, tmp_path / "store")
    store.replace(tables.STAGING[ORDERS], orders_df)
    assert append_staged(store, ORDERS, orders_df).count() == 0


def test_mart_merge_looks_up_lines_once_and_deduplicates_affected_customers(
    spark, tmp_path, monkeypatch
):
    orders = [
        order("1"),
        order("2", customer_id=None),
        order("3", customer_id="3"),
        order(None),
    ]
    lines = [
        line("a", "1"),
        line("a", "1"),
        line("b", "2"),
        line(None, "1"),
        line("c", None),
    ]
    lines += [
        line("moved", "1", loaded_at=EARLY),
        line("moved", "3"),
        line("waiting", "4"),
    ]
    new_orders = [
        order("1", customer_id="4", loaded_at=LATE),
        order("4"),
        order("4"),
        order(" "),
    ]
    new_lines = [
        line("b", "1", loaded_at=LATE),
        line("a", None, loaded_at=LATE),
        line(None, "2"),
    ]
    store = build_store(spark, tmp_path, [tables.CUSTOMER_KPIS], orders, lines)
    index_name = tables.STAGED_LINES_BY_ID.name
    index_lookups = spy_on_parquet_writes(
        monkeypatch, lambda df: index_name in str(df.inputFiles())
    )
    customer_counts = spy_on_parquet_writes(
        monkeypatch,
        lambda df: df.columns == ["customer_id", "order_date"] and df.count(),
    )
    merge(store, "next", new_orders, new_lines)
    expected_model = build_sales_model(spark, orders + new_orders, lines + new_lines)
    for table in (tables.CLEAN_ORDERS, tables.FACT_SALES, tables.CUSTOMER_KPIS):
        assert_same_rows(
            collect_rows(store.read(table)), collect_rows(expected_model.table(table))
        )
    assert (sum(index_lookups), sum(customer_counts)) == (1, 3)


def test_product_merge_detects_removed_lines_from_fact_table(
    spark, tmp_path, monkeypatch
):
    # Each product has an old line, plus a latest line in a separate order that covers one scenario.
    scenarios = [
        "renamed",
        "voided",
        "swapped",
        "backdated",
        "undated",
        "returned",
        "replayed",
    ]
    orders = [
        order("old", order_date="2023-06-01"),
        *map(order, scenarios),
        order(None),
    ]
    latest = {
        scenario: line(scenario, scenario, product_id=scenario)
        for scenario in scenarios
    }
    lines = [
        line(f"old {scenario}", "old", product_id=scenario, product_name=None)
        for scenario in scenarios
    ]
    lines += [*latest.values(), latest["voided"], line(None, "old")]
    new_orders = [
        order("backdated", order_date="2022-01-01"),
        order("undated", order_date=None),
    ]
    new_orders += [order("returned", status="returned")] * 2
    new_lines = [
        latest["renamed"] | {"product_name": "Pot"},
        latest["voided"] | {"quantity": None},
    ]
    new_lines += [latest["swapped"] | {"product_id": None}, latest["replayed"]] * 2
    batch = [
        [row | {"loaded_at": LATE} for row in rows] for rows in (new_orders, new_lines)
    ]
    store = build_store(
        spark, tmp_path, [tables.DIM_PRODUCTS, tables.FACT_SALES], orders, lines
    )
    plans = spy_on_parquet_writes(
        monkeypatch, logical_plan, "product_name", "order_date"
    )
    merge(store, "next", *batch)
    expected_df = build_sales_model(spark, orders + batch[0], lines + batch[1]).table(
        tables.DIM_PRODUCTS
    )
    assert_same_rows(
        collect_rows(store.read(tables.DIM_PRODUCTS)), collect_rows(expected_df)
    )
    plan_nodes = [node for plan in plans for node in plan.splitlines()]
    # Expect one deduplication window per feed, only for the state that includes the new batch.
    assert sum("Window [" in node and "loaded_at" in node for node in plan_nodes) == 2
