"""Definitions of the two source feeds: orders and order lines."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tillhouse.operators.rows import union_all


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed's string columns and the names of the tables that store it."""

    name: str
    staging_table: str
    updates_table: str
    archive_table: str
    widths: dict[str, int]
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The column names in file order."""
        return list(self.widths)

    @property
    def key(self) -> str:
        """The business key column, which identifies a record across batches."""
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        """The non-key column names."""
        return self.columns[1:]

    @property
    def version_order(self) -> list[str]:
        """The sort columns for deduplication: load time, then the raw values as tiebreakers."""
        return ["loaded_at", *self.attributes]

    @property
    def staged_schema(self) -> StructType:
        """The staging schema: the string columns followed by the load timestamp."""
        string_fields = [StructField(name, StringType()) for name in self.columns]
        return StructType(
            [*string_fields, StructField("loaded_at", TimestampNTZType())]
        )


# Columns in file order with their agreed max lengths. Longer values are reported, never truncated.
ORDERS = Feed(
    name="orders",
    staging_table="stg_orders",
    updates_table="order_updates",
    archive_table="order_files",
    widths={
        "order_id": 20,
        "customer_id": 20,
        "first_name": 100,
        "last_name": 100,
        "email": 150,
        "city": 100,
        "country": 100,
        "signup_date": 20,
        "segment": 50,
        "order_date": 20,
        "status": 30,
        "discount_pct": 20,
    },
    required=("order_id", "order_date"),
)

ORDER_ITEMS = Feed(
    name="order_items",
    staging_table="stg_order_items",
    updates_table="order_item_updates",
    archive_table="order_item_files",
    widths={
        "order_item_id": 20,
        "order_id": 20,
        "product_id": 20,
        "product_name": 150,
        "category": 100,
        "quantity": 20,
        "unit_price": 20,
    },
    required=("order_item_id", "order_id"),
)

FEEDS = (ORDERS, ORDER_ITEMS)


def union_feeds(get_df: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union ``get_df(feed)`` for both feeds, with a leading ``feed`` column naming the source."""
    return union_all(
        get_df(feed).select(lit(feed.name).alias("feed"), "*") for feed in FEEDS
    )
