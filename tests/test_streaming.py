"""Test that stream restarts do not lose or duplicate records, or restore deleted ones."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tests.builders import EARLY, LATE, order, staged, write_csv
from tests.plans import count_scanned_rows, count_shuffled_rows, spy_on_parquet_writes
from tillhouse.feeds import ORDERS
from tillhouse.plans.layers import load_staging
from tillhouse.sources.csv_feeds import SOURCE_FILE, watch_feed
from tillhouse.sources.store import Store
from tillhouse.streaming import runner
from tillhouse.warehouse.staging import append_staged
from tillhouse.warehouse.tables import CLEAN_ORDERS, STAGED_FILES, STAGING


def test_batch_replayed_after_crash_is_staged_once(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    original_merge = runner.merge_delivery

    def run_stream():
        stream_df = watch_feed(spark, str(tmp_path / "in"), ORDERS, files_per_batch=1)
        runner.start(spark, root, {ORDERS: stream_df}).awaitTermination()

    def merge_then_crash(*args):
        original_merge(*args)
        raise OSError("stopped after the store's commit and before Spark's")

    for name in "ab":
        write_csv(tmp_path / "in" / f"{name}.csv", ORDERS, [order(name)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(runner, "merge_delivery", merge_then_crash)
        run_stream()
    assert Store(spark, root).read(STAGING[ORDERS]).count() == 1
    write_csv(tmp_path / "in" / "sent_again.csv", ORDERS, [order("b")])
    run_stream()
    keys = [row.order_id for row in Store(spark, root).read(STAGING[ORDERS]).collect()]
    assert sorted(keys) == ["a", "b", "b"]


def test_stale_version_does_not_restore_deleted_order(spark, tmp_path):
    root = str(tmp_path / "store")
    input_dir = str(tmp_path / "in")

    def ingest_orders(*orders) -> list[str]:
        staged(spark, ORDERS, list(orders)).write.mode("append").parquet(input_dir)
        streams = {ORDERS: runner.watch_staged(spark, input_dir, ORDERS)}
        runner.start(spark, root, streams, [CLEAN_ORDERS]).awaitTermination()
        return [row.order_id for row in Store(spark, root).read(CLEAN_ORDERS).collect()]

    assert ingest_orders(order("1")) == ["1"]
    assert ingest_orders(order("1", order_date="n/a", loaded_at=LATE)) == []
    assert ingest_orders(order("1", loaded_at=EARLY), order("2", loaded_at=EARLY)) == [
        "2"
    ]


def test_each_file_is_staged_exactly_once_after_checkpoint_loss(spark, tmp_path):
    def run_stream(root: str) -> list[str]:
        stream_df = watch_feed(spark, str(tmp_path / "in"), ORDERS)
        runner.start(spark, root, {ORDERS: stream_df}).awaitTermination()
        return sorted(
            row.order_id for row in Store(spark, root).read(STAGING[ORDERS]).collect()
        )

    write_csv(tmp_path / "in" / "a.csv", ORDERS, [order("a")])
    run_stream(str(tmp_path / "store"))
    ignore_checkpoints = shutil.ignore_patterns("checkpoints")
    restored_root = shutil.copytree(
        tmp_path / "store", tmp_path / "restored", ignore=ignore_checkpoints
    )
    write_csv(tmp_path / "in" / "b.csv", ORDERS, [order("b")])
    assert run_stream(str(restored_root)) == ["a", "b"]


def test_stream_ingests_only_new_files_after_batch_load(spark, tmp_path):
    input_dir = tmp_path / "in box"
    store = Store(spark, tmp_path / "store")
    write_csv(input_dir / "a.csv", ORDERS, [order("a"), order("b")])
    load_staging(store, {ORDERS: str(input_dir)})
    store.commit()
    write_csv(input_dir / "sent_again.csv", ORDERS, [order("b")])
    stream_df = watch_feed(spark, str(input_dir), ORDERS)
    runner.start(spark, store.root, {ORDERS: stream_df}).awaitTermination()
    rows = Store(spark, store.root).read(STAGING[ORDERS]).collect()
    assert sorted(row.order_id for row in rows) == ["a", "b", "b"]


def test_batch_does_not_rescan_previously_staged_rows(spark, tmp_path, monkeypatch):
    def count_scanned_and_shuffled_rows(df) -> int:
        return count_scanned_rows(df, ORDERS.staging_table) + count_shuffled_rows(
            df, "email"
        )

    rows_by_file = {
        "a": [order("1"), order("1"), order("")],
        "empty": [],
        "again": [order("1")],
    }
    for name, rows in rows_by_file.items():
        write_csv(tmp_path / "in" / f"{name}.csv", ORDERS, rows)
    root = str(tmp_path / "store")
    row_counts = spy_on_parquet_writes(monkeypatch, count_scanned_and_shuffled_rows)
    stream_df = watch_feed(spark, str(tmp_path / "in"), ORDERS, files_per_batch=1)
    runner.start(spark, root, {ORDERS: stream_df}).awaitTermination()
    keys = [row.order_id for row in Store(spark, root).read(STAGING[ORDERS]).collect()]
    assert sorted(keys) == ["", "1", "1", "1"]
    assert row_counts and sum(row_counts) == 0


def test_staged_files_are_skipped_without_tracking_table_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    def stage_files(*file_ids: str | None) -> int:
        orders_df = staged(spark, ORDERS, list(map(order, file_ids)))
        appended_df = append_staged(
            store, ORDERS, orders_df.withColumn(SOURCE_FILE, orders_df[0].cast("long"))
        )
        store.commit()
        return appended_df.count()

    monkeypatch.setattr("tillhouse.warehouse.staging.COMPACTION_FAN_IN", 2)
    store = Store(spark, tmp_path)
    store.register(STAGING[ORDERS], ORDERS.staged_schema, {})
    assert stage_files("1", "1", None) == 3
    store.register(STAGED_FILES[ORDERS], StructType(), {})
    assert stage_files("1", "2", None) == 2
    assert stage_files("1", "2", "3") == 1
