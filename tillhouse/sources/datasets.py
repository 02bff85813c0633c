"""Readers for the input tables, each stored as ``<name>.parquet`` with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import Feed

ARCHIVE_SCHEMA = "file_id bigint, loaded_at timestamp_ntz, csv_text string"
SELECTIONS_SCHEMA = """
    selection_id bigint, segments array<string>, countries array<string>,
    categories array<string>, order_years array<int>, statuses array<string>
"""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_staged(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the feed's staging table, which holds every ingested record version as raw strings."""
    return spark.read.schema(feed.staged_schema).parquet(
        table_path(data_dir, feed.staging_table)
    )


def read_updates(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the feed's next incremental batch, which has not been merged yet."""
    return spark.read.schema(feed.staged_schema).parquet(
        table_path(data_dir, feed.updates_table)
    )


def read_archive(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the feed's archived CSV files, one row per file."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(
        table_path(data_dir, feed.archive_table)
    )


def read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboard's saved slicer selections."""
    return spark.read.schema(SELECTIONS_SCHEMA).parquet(
        table_path(data_dir, "report_selections")
    )
