"""Test CSV feeds, CSV exports, the table store and scratch space."""

import csv
import os
from datetime import date, datetime, timezone
from pathlib import Path

import pytest

from tests.builders import EARLY, line, write_csv
from tillhouse.feeds import ORDER_ITEMS
from tillhouse.sources.csv_feeds import read_feed
from tillhouse.sources.scratch import Workspace, scratch_folder
from tillhouse.sources.store import Store, Table

NUMBERS_TABLE = Table("numbers", key=("id",), partition_by="id div 10")

# Synthetic strings that exercise edge cases in CSV writers and readers.
EDGE_CASE_STRINGS = [
    *(None, "", " ", "  padded ", '"', '""', 'a "b", c', "\\", "ends in \\", '\\"'),
    *(
        "\\N",
        "null",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\n",
        "\r",
        "\t",
        "#hash",
        "💡ブ",
        "a\0b",
    ),
    *("\N{ZERO WIDTH NO-BREAK SPACE}mark", "\N{LINE SEPARATOR}", "z" * 100_000),
]


def test_read_feed_preserves_raw_field_values(spark, tmp_path):
    # Synthetic file with an empty first line, a repeated header, and wrong column counts.
    text = '\norder_item_id,order_id\r\n \t\r\n1, 2 ,"a,""b""",c\\,d\re,,7,8\r\n#9'
    (tmp_path / "odd.csv").write_bytes(text.encode())
    assert read_feed(spark, str(tmp_path), ORDER_ITEMS, EARLY).collect() == [
        ("order_item_id", "order_id", "", "", "", "", "", EARLY),
        ("1", " 2 ", 'a,"b"', "c\\", "d\re", "", "7", EARLY),
        ("#9", "", "", "", "", "", "", EARLY),
    ]


def test_malformed_quotes_do_not_drop_rows(spark, tmp_path):
    # Deliberately malformed CSV lines.
    lines = ["header", '1,"open', '2,a"b', '3,"a"b,c', '4,"', "5" + "," * 30_000, "6"]
    (tmp_path / "stray.csv").write_text("\n".join(lines))
    keys = [
        row.order_item_id
        for row in read_feed(spark, str(tmp_path), ORDER_ITEMS).collect()
    ]
    assert keys == list("123456")


def test_only_headers_are_skipped_regardless_of_file_partitioning(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    keys_by_file = {
        size: [f"{size}-{n}" for n in range(size)] for size in (0, 1, 2, 3, 150)
    }
    for file, ids in keys_by_file.items():
        write_csv(
            tmp_path / f"{file}.csv", ORDER_ITEMS, [line(key, "1") for key in ids]
        )
    actual = [
        row.order_item_id
        for row in read_feed(session, str(tmp_path), ORDER_ITEMS).collect()
    ]
    assert sorted(actual) == sorted(key for ids in keys_by_file.values() for key in ids)


def test_loaded_at_uses_folder_name_or_file_mtime_regardless_of_time_zone(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    dst_overlap_time = datetime(2024, 11, 3, 6, 30)
    write_csv(
        tmp_path / "loaded_at=2024-03-10T02_30_00" / "a.csv",
        ORDER_ITEMS,
        [line("a", "1")],
    )
    write_csv(tmp_path / "b.csv", ORDER_ITEMS, [line("b", "1")])
    os.utime(
        tmp_path / "b.csv",
        (0, dst_overlap_time.replace(tzinfo=timezone.utc).timestamp()),
    )
    df = read_feed(session, str(tmp_path), ORDER_ITEMS).select(
        "order_item_id", "loaded_at"
    )
    assert dict(df.collect()) == {"a": dst_gap_time, "b": dst_overlap_time}


def test_writes_are_invisible_until_committed(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace(NUMBERS_TABLE, spark.range(25))
    assert NUMBERS_TABLE not in Store(spark, tmp_path)
    store.commit()
    snapshot_df = Store(spark, tmp_path).read(NUMBERS_TABLE)
    store.replace(NUMBERS_TABLE, spark.range(3))
    store.commit()
    assert (
        snapshot_df.count(),
        Store(spark, tmp_path).read(NUMBERS_TABLE).count(),
    ) == (25, 3)


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    store.replace(NUMBERS_TABLE, spark.range(5, 30, 10))
    unchanged_folder = store.folders(NUMBERS_TABLE)["2"]
    store.replace_partitions(NUMBERS_TABLE, spark.range(2), {"0", "1"})
    assert sorted(row.id for row in store.read(NUMBERS_TABLE).collect()) == [0, 1, 25]
    assert store.folders(NUMBERS_TABLE)["2"] == unchanged_folder


def test_store_is_readable_after_moving_root(spark, tmp_path):
    store = Store(spark, tmp_path / "here")
    store.replace(NUMBERS_TABLE, spark.range(25))
    store.commit()
    new_root = (tmp_path / "here").rename(tmp_path / "over there")
    assert Store(spark, new_root).read(NUMBERS_TABLE).count() == 25


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_replaced_folders_are_listed_as_obsolete_but_not_deleted(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace(NUMBERS_TABLE, spark.range(3))
    replaced_folder = Path(store.folders(NUMBERS_TABLE)["0"]).parent
    store.replace(NUMBERS_TABLE, spark.range(4))
    store.commit()
    assert (
        store.obsolete_folders() == [str(replaced_folder)] and replaced_folder.exists()
    )


def test_saved_draft_is_resumable_but_not_visible_or_obsolete(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace(NUMBERS_TABLE, spark.range(3))
    store.commit()
    store.replace(NUMBERS_TABLE, store.keep(spark.range(5)))
    store.save_draft()
    reopened_store = Store(spark, tmp_path)
    assert (
        reopened_store.read(NUMBERS_TABLE).count() == 3
        and reopened_store.obsolete_folders() == []
    )
    reopened_store.resume_draft()
    assert reopened_store.read(NUMBERS_TABLE).count() == 5 and not any(
        (tmp_path / "work").iterdir()
    )


def test_workspace_deletes_only_its_own_superseded_results(spark, tmp_path):
    (tmp_path / "foreign").mkdir()
    workspace = Workspace(spark, str(tmp_path))
    df = workspace.keep(spark.range(3))
    df = workspace.advance(df.union(df))
    assert df.count() == 6 and len(list(tmp_path.iterdir())) == 2
    workspace.release()
    assert [path.name for path in tmp_path.iterdir()] == ["foreign"]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    folder = scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.startswith(checkpoint_dir) and folder != scratch_folder(spark, "test")
