"""Builders for small test datasets. All names, emails and places are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import FEEDS, ORDER_ITEMS, ORDERS, Feed
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.warehouse.model import SalesModel

EARLY, MIDDLE, LATE = (datetime(2024, month, 1, 12) for month in (6, 7, 8))

LABELS_TYPE = pa.list_(pa.string())
ARCHIVE_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "loaded_at": pa.timestamp("us"), "csv_text": pa.string()}
)
SELECTIONS_SCHEMA = pa.schema(
    {
        "selection_id": pa.int64(),
        "segments": LABELS_TYPE,
        "countries": LABELS_TYPE,
        "categories": LABELS_TYPE,
        "order_years": pa.list_(pa.int32()),
        "statuses": LABELS_TYPE,
    }
)


def order(order_id: str | None, **changes) -> dict:
    """Build a staged order from valid defaults, applying ``changes`` as column overrides."""
    return {
        "order_id": order_id,
        "customer_id": "1",
        "first_name": "Ana",
        "last_name": "Sol",
        "email": "ana@shop.example",
        "city": "Villa",
        "country": "Norte",
        "signup_date": "2023-05-01",
        "segment": "Plus",
        "order_date": "2024-01-15",
        "status": "delivered",
        "discount_pct": "0",
        "loaded_at": MIDDLE,
    } | changes


def line(order_item_id: str | None, order_id: str | None, **changes) -> dict:
    """Build a staged order line from valid defaults, applying ``changes`` as column overrides."""
    return {
        "order_item_id": order_item_id,
        "order_id": order_id,
        "product_id": "1",
        "product_name": "Kettle",
        "category": "Kitchen",
        "quantity": "1",
        "unit_price": "10.00",
        "loaded_at": MIDDLE,
    } | changes


def staged(spark: SparkSession, feed: Feed, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the feed's staging schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, _build_staging_schema(feed)), feed.staged_schema
    )


def create_df(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """Create a DataFrame from tuples and space-separated column names, inferring the types."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=columns.split())
    )


def build_sales_model(
    spark: SparkSession,
    orders: list[dict],
    lines: list[dict] = (),
    rules: Rules = DEFAULT_RULES,
) -> SalesModel:
    """Build a SalesModel from staged orders and order lines."""
    rows_by_feed = {ORDERS: orders, ORDER_ITEMS: list(lines)}
    return SalesModel(lambda feed: staged(spark, feed, rows_by_feed[feed]), rules)


def csv_text(feed: Feed, rows: list[dict]) -> str:
    """Serialize rows as CSV with a header. Values must not require quoting."""
    lines = [feed.columns, *([row[name] for name in feed.columns] for row in rows)]
    return "".join(",".join(fields) + "\r\n" for fields in lines)


def write_csv(path: Path, feed: Feed, rows: list[dict]) -> None:
    """Write rows to an unquoted CSV file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(csv_text(feed, rows).encode())


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the input tables to ``folder`` as Parquet; omitted tables are written empty."""
    schemas = {"report_selections": SELECTIONS_SCHEMA}
    for feed in FEEDS:
        schemas[feed.staging_table] = schemas[feed.updates_table] = (
            _build_staging_schema(feed)
        )
        schemas[feed.archive_table] = ARCHIVE_SCHEMA
    folder.mkdir(exist_ok=True)
    for name, schema in schemas.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _build_staging_schema(feed: Feed) -> pa.Schema:
    return pa.schema(
        dict.fromkeys(feed.columns, pa.string()) | {"loaded_at": pa.timestamp("us")}
    )
