"""Scalability tests: task sizes, shuffles and broadcasts must stay bounded as tables grow."""

from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tests.builders import LATE, create_df, line, order, staged, write_csv, write_tables
from tests.plans import (
    logical_plan,
    operators,
    count_shuffled_rows,
    spy_on_parquet_writes,
)
from tests.test_incremental import merge, build_store
from tillhouse.catalog import get_all_queries
from tillhouse.feeds import FEEDS, ORDER_ITEMS, ORDERS
from tillhouse.incremental.deltas import Delta
from tillhouse.incremental.figures import WINDOW_UNITS
from tillhouse.incremental.rewrites import apply_changes
from tillhouse.learning.categories import infer_categories
from tillhouse.operators import sizing
from tillhouse.operators.communities import modularity_communities
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.reporting.slicers import slicer_cube
from tillhouse.sources.csv_feeds import read_feed
from tillhouse.sources.store import Store, Table
from tillhouse.streaming.replay import REPLAY_ROUNDS
from tillhouse.warehouse import tables
from tillhouse.warehouse.marts import add_product_category
from tillhouse.warehouse.model import open_model
from tillhouse.warehouse.staging import StagingSnapshot, append_staged


def test_community_detection_iterations_do_not_broadcast(spark, monkeypatch):
    def count_broadcasts(df) -> int:
        return len(list(operators(df, "BroadcastExchange")))

    broadcast_counts = spy_on_parquet_writes(monkeypatch, count_broadcasts, "gain")
    edges = create_df(
        spark, [(1, 2, 3), (2, 1, 3), (3, 4, 3), (4, 3, 3)], "src dst weight"
    )
    communities = dict(modularity_communities(edges).collect())
    assert communities[1] == communities[2] != communities[3] == communities[4]
    assert broadcast_counts and not any(broadcast_counts)


@pytest.fixture
def large_tables(monkeypatch):
    """Lower the size threshold so every stored table is treated as large."""
    monkeypatch.setattr("tillhouse.operators.sizing.LARGE_INPUT_BYTES", 1)


def test_initial_load_shuffles_only_duplicate_keys(
    spark, tmp_path, monkeypatch, large_tables
):
    shuffled_rows = spy_on_parquet_writes(
        monkeypatch, lambda df: count_shuffled_rows(df, "email")
    )
    orders = [order(str(key)) for key in range(100)] + [
        order(" 7", city="New", loaded_at=LATE)
    ]
    result = build_store(spark, tmp_path, [tables.CLEAN_ORDERS], orders).read(
        tables.CLEAN_ORDERS
    )
    cities = dict(result.select("order_id", "city").collect())
    assert result.count() == len(cities) == 100 and cities["7"] == "New"
    assert sum(shuffled_rows) <= 2


def test_apply_changes_does_not_shuffle_unchanged_rows(
    spark, tmp_path, monkeypatch, large_tables
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = Store(session, tmp_path)
    table = Table("notes", key=("id",), partition_by="id % 2")
    store.replace(table, session.range(100).selectExpr("id", "'old' AS note"))
    changes = create_df(
        session, [(0, "old", -1), (1, "old", -1), (1, "new", 1)], "id note sign"
    )
    shuffled_rows = spy_on_parquet_writes(
        monkeypatch, lambda df: count_shuffled_rows(df, "note")
    )
    apply_changes(store, table, changes)
    assert sorted(store.read(table).collect()) == [
        (1, "new"),
        *((n, "old") for n in range(2, 100)),
    ]
    assert sum(shuffled_rows) <= 2


def get_max_repartition_count(df, column: str) -> int:
    """Return the largest partition count among the plan's explicit repartitions on a column."""
    return max(
        exchange.numPartitions()
        for exchange in operators(df, "Exchange")
        if exchange.shuffleOrigin().toString() == "REPARTITION_BY_NUM"
        and column in exchange.outputPartitioning().toString()
    )


def test_category_inference_partitions_scale_with_intermediate_size(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.sizing.TASK_ROWS", 50)
    products = [(str(key), "Pan", f"Shelf {key % 20}") for key in range(40)]
    result = infer_categories(
        create_df(spark, products, "product_id product_name category")
    )
    assert get_max_repartition_count(result, "product_id") >= 40 * 20 / 50


def test_infrequent_pairs_are_pruned_after_one_shuffle(spark, monkeypatch):
    baskets = [range(start, start + 20) for start in range(0, 100, 20)]
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    basket_items += [(10 + item % 20, item) for item in range(100)] + [(99, 0), (99, 1)]
    basket_items += [
        (basket, item) for item in range(1000, 1070) for basket in (100, item // 2)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffled_rows = spy_on_parquet_writes(
        monkeypatch, lambda df: count_shuffled_rows(df, "baskets"), "item_a"
    )
    result = find_frequent_pairs(create_df(session, basket_items, "basket item"), 2)
    assert sorted(result.collect()) == [
        (a, a + 1, 2) for a in (0, *range(1000, 1070, 2))
    ]
    num_pairs = (
        5 * len([*combinations(range(20), 2)])
        + 20 * len([*combinations(range(5), 2)])
        + 35
    )
    assert sum(shuffled_rows) + count_shuffled_rows(result, "baskets") < num_pairs / 10


def test_recommendation_candidates_are_ranked_without_shuffle(
    spark, small_dir, monkeypatch
):
    shuffled_rows = spy_on_parquet_writes(
        monkeypatch, lambda df: count_shuffled_rows(df, "max"), "customer_id", "score"
    )
    get_all_queries()["product_recommendations"](spark, small_dir)
    assert shuffled_rows == [0]


def test_large_batch_is_cleaned_once_for_all_tables(
    spark, tmp_path, monkeypatch, large_tables
):
    store = build_store(
        spark, tmp_path, [tables.CUSTOMER_KPIS], [order("1")], [line("1", "1")]
    )
    plans = spy_on_parquet_writes(monkeypatch, logical_plan)
    merge(
        store, "next", [order("1", discount_pct="50", loaded_at=LATE)], [line("2", "1")]
    )
    assert store.read(tables.CUSTOMER_KPIS).first().lifetime_value == 10
    # Each of the two feeds is deduplicated once without the new batch and once with it.
    assert sum(plan.count("Window [") for plan in plans) == 4


def test_incoming_order_lines_are_looked_up_once(spark, tmp_path, monkeypatch):
    def spy_lookup(self, feed, ids):
        if ids.columns == [ORDER_ITEMS.key]:
            requested_ids.extend(key for (key,) in ids.collect())
        return original_lookup(self, feed, ids)

    original_lookup = StagingSnapshot.lookup
    requested_ids = []
    monkeypatch.setattr(StagingSnapshot, "lookup", spy_lookup)
    store = build_store(
        spark, tmp_path, [], [order("1")], [line("a", "1"), line("b", "1")]
    )
    batch = {ORDERS: [], ORDER_ITEMS: [line("b", "1", loaded_at=LATE), line("c", "1")]}
    delta = Delta(
        store, StagingSnapshot(store), {f: staged(spark, f, batch[f]) for f in FEEDS}
    )
    assert sorted(row[0] for row in delta.before.staged(ORDER_ITEMS).collect()) == [
        "a",
        "b",
    ]
    assert sorted(requested_ids) == ["a", "b", "c"]


def test_append_staged_does_not_broadcast_full_file_history(
    spark, tmp_path, monkeypatch
):
    def stage_orders(input_dir: str):
        return append_staged(
            store, ORDERS, read_feed(spark, input_dir, ORDERS, with_source=True)
        )

    def count_broadcast_rows(df) -> int:
        exchanges = operators(df, "BroadcastExchange")
        return sum(
            exchange.metrics().apply("numOutputRows").value() for exchange in exchanges
        )

    store = build_store(spark, tmp_path / "store", [], [])
    for name in [*(f"old/{i}" for i in range(20)), "new/0"]:
        write_csv(tmp_path / f"{name}.csv", ORDERS, [order(name)])
    stage_orders(str(tmp_path / "old"))
    store.commit()
    broadcast_rows = spy_on_parquet_writes(monkeypatch, count_broadcast_rows)
    assert stage_orders(str(tmp_path / "new")).count() == 1
    assert sum(broadcast_rows) <= 2


@pytest.mark.parametrize(
    "name", ["refresh_dashboard", "export_marts_csv", "kpi_reconciliation"]
)
def test_reports_on_both_marts_clean_each_feed_once(spark, tmp_path, monkeypatch, name):
    data_dir = write_tables(
        tmp_path, stg_orders=[order("1")], stg_order_items=[line("1", "1")]
    )
    plans = spy_on_parquet_writes(monkeypatch, logical_plan)
    get_all_queries()[name](spark, data_dir)
    plan_nodes = [node for plan in plans for node in plan.splitlines()]
    assert sum("Window [" in node and "loaded_at" in node for node in plan_nodes) == 2


@pytest.mark.parametrize("name", ["product_centrality", "basket_pairs"])
def test_pair_counting_uses_small_shuffle_partitions(
    spark, tmp_path, monkeypatch, name
):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    original_value = spark.conf.get(conf_key)
    advisory_sizes = spy_on_parquet_writes(
        monkeypatch, lambda df: spark.conf.get(conf_key), "item"
    )
    lines = [line(key + item, key, product_id=item) for key in "123" for item in "ab"]
    data_dir = write_tables(
        tmp_path, stg_orders=list(map(order, "123")), stg_order_items=lines
    )
    assert get_all_queries()[name](spark, data_dir).count() > 0
    assert set(advisory_sizes) == {str(sizing.SHUFFLE_TASK_BYTES)}
    assert spark.conf.get(conf_key) == original_value


def test_units_are_expanded_into_sliding_windows_after_shuffle(
    spark, tmp_path, monkeypatch
):
    store = build_store(
        spark, tmp_path, [WINDOW_UNITS], [], [line("1", "1", quantity="5")]
    )
    shuffled_rows = spy_on_parquet_writes(
        monkeypatch, lambda df: count_shuffled_rows(df, "window_start"), "window_start"
    )
    merge(store, "next", lines=[line("1", "1", quantity="2", loaded_at=LATE)])
    assert [row.units for row in store.read(WINDOW_UNITS).collect()] == [2] * 7
    assert shuffled_rows[0] == 0


@pytest.mark.parametrize("name", ["sliced_executive_cards", "slicer_cube"])
def test_order_aggregation_has_bounded_partition_size(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("tillhouse.operators.sizing.TASK_ROWS", 20)
    keys = [str(key) for key in range(100)]
    data_dir = write_tables(
        tmp_path,
        stg_orders=list(map(order, keys)),
        stg_order_items=[line(key, key) for key in keys],
        report_selections=[{"selection_id": 1}],
    )
    assert (
        get_max_repartition_count(get_all_queries()[name](spark, data_dir), "order_id")
        >= 2 * 100 / 20
    )


def test_line_update_does_not_shuffle_other_lines_in_order(
    spark, tmp_path, monkeypatch
):
    lines = [line(str(key), "1") for key in range(100)]
    store = build_store(spark, tmp_path, [tables.CUSTOMER_KPIS], [order("1")], lines)
    shuffled_rows = spy_on_parquet_writes(
        monkeypatch, lambda df: count_shuffled_rows(df, "unit_price"), "sign"
    )
    merge(store, "next", lines=[line("7", "1", quantity="3", loaded_at=LATE)])
    assert store.read(tables.CUSTOMER_KPIS).first().lifetime_value == 1020
    assert 0 < sum(shuffled_rows) < 20


def test_merge_intermediate_files_use_zstd_compression(spark, tmp_path):
    store = build_store(
        spark, tmp_path, [tables.FACT_SALES], [order("1")], [line("1", "1")]
    )
    batch = {ORDERS: [order("1", discount_pct="50", loaded_at=LATE)], ORDER_ITEMS: []}
    delta = Delta(
        store, StagingSnapshot(store), {f: staged(spark, f, batch[f]) for f in FEEDS}
    )
    changes = delta.table_changes(tables.FACT_SALES)
    assert dict(changes.select("sign", "net_revenue").collect()) == {-1: 10, 1: 5}
    files = [pq.read_metadata(path) for path in (tmp_path / "work").rglob("*.parquet")]
    assert {
        file.row_group(0).column(0).compression for file in files if file.num_rows
    } == {"ZSTD"}


def test_sales_mart_shuffles_product_names_once_and_never_revenue(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lines = [line(str(key), "1", product_name=f"Kettle {key}") for key in range(100)]
    orders = [order("1", discount_pct="5")]
    model = open_model(
        session, write_tables(tmp_path, stg_orders=orders, stg_order_items=lines)
    )
    sales = model.sharing(*tables.CLEAN.values()).sharing(tables.FACT_SALES).sales
    assert (
        sales.select("product_name", "net_revenue").collect()
        == [("Kettle 99", 9.5)] * 100
    )
    assert count_shuffled_rows(sales, "net_revenue") == 0
    assert count_shuffled_rows(sales, "product_name") <= 102


def test_only_latest_product_name_is_shuffled(
    spark, tmp_path, monkeypatch, large_tables
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffled_rows = spy_on_parquet_writes(
        monkeypatch,
        lambda df: count_shuffled_rows(df, "product_name"),
        "product_name",
        "order_date",
    )
    lines = [
        line(str(key), str(key % 3), product_name=f"Kettle {key}") for key in range(100)
    ]
    orders = [order("1"), order("2", order_date="2023-01-01")]
    store = build_store(session, tmp_path, [tables.DIM_PRODUCTS], orders, lines)
    assert [row.product_name for row in store.read(tables.DIM_PRODUCTS).collect()] == [
        "Kettle 97"
    ]
    assert sum(shuffled_rows) == 1


def test_pair_generation_partitions_scale_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.cooccurrence.TASK_PAIRS", 500)
    partition_counts = spy_on_parquet_writes(
        monkeypatch, lambda df: get_max_repartition_count(df, "tile_a"), "a_is_rarer"
    )
    basket_items = [(basket, item) for basket in range(3) for item in range(200)]
    result = find_frequent_pairs(create_df(spark, basket_items, "basket item"), 3)
    expected_pairs = [(*pair, 3) for pair in combinations(range(200), 2)]
    assert sorted(result.collect()) == expected_pairs
    assert min(partition_counts) >= len(expected_pairs) / 500


def test_stream_replay_does_not_sort_or_cache_rows(spark, tmp_path, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    writer_limits = spy_on_parquet_writes(
        monkeypatch, lambda df: int(spark.conf.get(conf_key)), "wave"
    )
    plans = spy_on_parquet_writes(monkeypatch, logical_plan)
    data_dir = write_tables(
        tmp_path, stg_orders=[order("1")], stg_order_items=[line("1", "1")]
    )
    assert (
        get_all_queries()["stream_daily_cards"](spark, data_dir).first().net_revenue
        == 10
    )
    assert not any("InMemoryRelation" in plan for plan in plans)
    assert (
        min(writer_limits) > REPLAY_ROUNDS
        and spark.conf.get(conf_key) == original_value
    )


def test_slicer_cube_uses_skew_join_for_hot_product_key(spark, monkeypatch):
    def has_skew_join(df) -> bool:
        return any(operators(df, "SortMergeJoin(skew=true)"))

    monkeypatch.setattr("tillhouse.operators.sizing.SHUFFLE_TASK_BYTES", 16 << 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lines = session.range(0, 40_000, 1, 8).selectExpr(
        *("id AS order_id", "id AS customer_id", "if(id % 2 = 0, 0, id) AS product_id"),
        *("DATE '2024-01-15' AS order_date", "'delivered' AS status"),
        *("1 AS is_valid_sale", "2.50 AS net_revenue"),
    )
    ids = session.range(40_000)
    products = ids.selectExpr("id AS product_id", "'Kitchen' AS category")
    customers = ids.selectExpr(
        "id AS customer_id", "'Plus' AS segment", "'NORTE' AS country"
    )
    skew_join_flags = spy_on_parquet_writes(monkeypatch, has_skew_join)
    total = (
        slicer_cube(add_product_category(lines, products), customers)
        .filter("rolled_up = 31")
        .first()
    )
    assert (total.total_orders, total.net_revenue) == (40_000, 100_000)
    assert skew_join_flags == [True]
