"""Test that incremental merges produce the same results as a full rebuild."""

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.builders import EARLY, LATE, line, build_sales_model, order, staged
from tests.comparison import assert_same_rows, collect_rows
from tillhouse.feeds import FEEDS, ORDER_ITEMS, ORDERS
from tillhouse.incremental.deltas import Delta
from tillhouse.incremental.figures import DAILY_TOTALS
from tillhouse.incremental.merge import (
    LIVE_TABLES,
    add_incremental_tables,
    merge_delivery,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.sorted_files import read_by_id_ranges, write_sorted
from tillhouse.sources.store import Store
from tillhouse.warehouse import tables
from tillhouse.warehouse.staging import StagingSnapshot


def build_store(spark, root, incremental_tables, orders, lines=()) -> Store:
    store = Store(spark, root)
    for feed, rows in zip(FEEDS, (orders, lines)):
        store.replace(tables.STAGING[feed], staged(spark, feed, list(rows)))
    add_incremental_tables(store, incremental_tables)
    return store


def merge(store, batch_id, orders=(), lines=()) -> bool:
    feed_rows = {ORDERS: orders, ORDER_ITEMS: lines}
    batch = {
        feed: staged(store.spark, feed, feed_rows[feed])
        for feed in FEEDS
        if feed_rows[feed]
    }
    return merge_delivery(store, batch_id, batch)


def test_incremental_tables_match_full_rebuild_regardless_of_batching(
    spark, tmp_path, monkeypatch
):
    # Shrink the join prefilter to produce many false positives, as a very large batch would.
    monkeypatch.setattr("tillhouse.operators.joins.SIEVE_ADDRESS_BITS", 2)
    data = generate_edge_case_tables(seed=11)
    orders = data["stg_orders"]
    lines = data["stg_order_items"]
    new_orders = data["order_updates"]
    new_lines = data["order_item_updates"]
    store = build_store(spark, tmp_path, LIVE_TABLES, orders, lines)
    batches = {
        "lines only": ([], new_lines[100:]),
        "overlapping": (new_orders[40:], new_lines[:150]),
        "orders only": (new_orders[:70], []),
    }
    for batch_id, (batch_orders, batch_lines) in batches.items():
        merge(store, batch_id, batch_orders, batch_lines)
        orders = orders + batch_orders
        lines = lines + batch_lines

    rebuilt_model = build_sales_model(spark, orders, lines)
    committed_store = Store(spark, tmp_path)
    run_concurrently(
        spark,
        LIVE_TABLES.values(),
        lambda spec: assert_same_rows(
            collect_rows(committed_store.read(spec.table)),
            collect_rows(spec.build(rebuilt_model)),
        ),
    )


def test_merge_rewrites_only_changed_month_partitions(spark, tmp_path):
    orders = [
        order(month, order_date=f"2024-{month}-01") for month in ("01", "02", "03")
    ]
    lines = [line(row["order_id"], row["order_id"]) for row in orders]
    store = build_store(
        spark, tmp_path, [tables.FACT_SALES, tables.DIM_DATE], orders, lines
    )
    before = store.folders(tables.FACT_SALES)
    stale = order("01", status="returned", loaded_at=EARLY)
    city_update = orders[1] | {"city": "Elsewhere", "loaded_at": LATE}
    merge(
        store,
        "next",
        [stale, city_update, order("03", order_date="2024-04-02", loaded_at=LATE)],
    )
    after = store.folders(tables.FACT_SALES)
    assert sorted(after) == ["2024-01", "2024-02", "2024-04"]
    assert [after[month] == before.get(month) for month in sorted(after)] == [
        True,
        True,
        False,
    ]
    assert max(row.date_id for row in store.read(tables.DIM_DATE).collect()) == 20240402


def test_customer_falls_back_to_older_order_or_is_deleted(spark, tmp_path):
    older_order = order("1", city="Old", order_date="2023-01-01")
    orders = [older_order, order("2"), order("3", customer_id="2")]
    store = build_store(spark, tmp_path, [tables.DIM_CUSTOMERS], orders)
    invalidated = order("2", order_date="")
    reassigned = order("3", customer_id="3", city="New")
    merge(
        store, "next", [row | {"loaded_at": LATE} for row in (invalidated, reassigned)]
    )
    customers = store.read(tables.DIM_CUSTOMERS).select("customer_id", "city")
    assert sorted(customers.collect()) == [("1", "Old"), ("3", "New")]


def test_merge_is_idempotent_across_failure_retry_and_replay(
    spark, tmp_path, monkeypatch
):
    def read_revenue():
        return [
            row.net_revenue
            for row in Store(spark, tmp_path).read(DAILY_TOTALS).collect()
        ]

    def fail_commit(store):
        raise OSError("stopped before the commit")

    store = build_store(spark, tmp_path, [DAILY_TOTALS], [order("1")], [line("1", "1")])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Store, "commit", fail_commit)
        merge(store, "next", lines=[line("2", "1")])
    assert read_revenue() == [10]
    assert merge(Store(spark, tmp_path), "next", lines=[line("2", "1")])
    assert not merge(Store(spark, tmp_path), "next", lines=[line("2", "1")])
    assert merge(Store(spark, tmp_path), "sent again", lines=[line("2", "1")])
    assert read_revenue() == [20]


def test_small_batches_are_compacted_without_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillhouse.warehouse.staging.COMPACTION_FAN_IN", 2)
    store = build_store(spark, tmp_path, [], [], [line("first", "1")])
    for batch_id in "abcde":
        merge(store, batch_id, lines=[line(batch_id, " 1")])
    assert len(store.folders(tables.STAGING[ORDER_ITEMS])) == 3
    staging = StagingSnapshot(store)
    staged_df = staging.rows(ORDER_ITEMS)
    key_dfs = staged_df.select("order_item_id"), staged_df.selectExpr(
        "trim(order_id) AS order_id"
    )
    for result in (
        staged_df,
        *(staging.lookup(ORDER_ITEMS, key_df) for key_df in key_dfs),
    ):
        assert sorted(row.order_item_id for row in result.collect()) == [
            *"abcde",
            "first",
        ]
    assert not merge(store, "a", [order("a")])


def test_replayed_batch_is_skipped_after_many_other_batches(spark, tmp_path):
    store = build_store(spark, tmp_path, [], [])
    assert merge(store, "first", [order("1")])
    store.notes["merged"] |= {f"other {i}": 0 for i in range(5000)}
    assert merge(store, "last", [order("2")])
    assert not merge(Store(spark, tmp_path), "first", [order("1")])


def test_only_affected_rows_are_reprocessed_when_prefilter_saturates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.joins.sieve", lambda df, keys: df)
    lines = [line(str(key), str(key // 2)) for key in range(200)]
    store = build_store(
        spark, tmp_path, [], [order(str(key)) for key in range(100)], lines
    )
    batch = {ORDERS: [order(" 1")], ORDER_ITEMS: [line("10", "7", loaded_at=LATE)]}
    delta = Delta(
        store, StagingSnapshot(store), {f: staged(spark, f, batch[f]) for f in FEEDS}
    )
    affected_ids = [
        sorted(int(row[0]) for row in delta.before.staged(f).collect()) for f in FEEDS
    ]
    assert affected_ids == [[1, 5, 7], [2, 3, 10, 11, 14, 15]]


@pytest.mark.parametrize("history", [300, 3000])
def test_lookup_file_count_is_independent_of_history_size(
    spark, tmp_path, monkeypatch, history
):
    monkeypatch.setattr("tillhouse.sources.sorted_files.ROWS_PER_FILE", 50)
    lines = [line(str(key), str(history - key)) for key in range(history)]
    staging = StagingSnapshot(build_store(spark, tmp_path, [], [], lines))
    lookup_df = staged(
        spark, ORDER_ITEMS, [lines[7], lines[-1], line("unknown", "unknown")]
    )
    for column in ("order_item_id", "order_id"):
        result = staging.lookup(ORDER_ITEMS, lookup_df.select(column))
        assert_same_rows(collect_rows(result), [lines[7], lines[-1]])
        assert len(result.inputFiles()) == 2


def test_lookup_skips_most_parquet_pages_in_large_file(spark, tmp_path):
    df = spark.range(0, 800_000, 1, 2).selectExpr("string(id) AS order_id")
    write_sorted(df, "order_id", str(tmp_path / "run"))
    result = read_by_id_ranges(
        [str(tmp_path / "run")], df.schema, df.filter("order_id = '654321'")
    )
    assert result.collect() == [("654321",)]
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 20_000


def test_merge_avoids_full_scan_of_staging(spark, tmp_path, monkeypatch):
    incremental_tables = [
        table for table in LIVE_TABLES if table.name != "load_figures"
    ]
    store = build_store(
        spark, tmp_path, incremental_tables, [order("1")], [line("1", "1")]
    )
    original_rows = StagingSnapshot.rows

    def require_partition_filter(self, feed, partitions=None):
        assert partitions is not None
        return original_rows(self, feed, partitions)

    monkeypatch.setattr(StagingSnapshot, "rows", require_partition_filter)
    assert merge(
        store, "next", [order("1", order_date="", loaded_at=LATE)], [line("2", "2")]
    )


def test_merge_raises_when_staging_tables_are_missing(spark, tmp_path):
    with pytest.raises(LookupError, match="stg_orders"):
        merge(Store(spark, tmp_path), "first", [order("1")])
