"""Audits of the rows rejected and the values silently imputed during cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    trim,
    when,
)

from tillhouse.feeds import FEEDS, ORDER_ITEMS, ORDERS, Feed
from tillhouse.functions.dates import format_year_month, parse_date
from tillhouse.functions.numbers import parse_percent, parse_price
from tillhouse.functions.text import is_blank, is_white_space
from tillhouse.operators.rows import mark_latest
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Store, Table
from tillhouse.warehouse.cleaning import defect, get_valid_latest_versions
from tillhouse.warehouse.model import SalesModel

QUARANTINE_TABLES = {feed: Table(f"rejected_{feed.name}") for feed in FEEDS}

# Columns imputed during cleaning, each mapped to its (blank check, parser) pair.
IMPUTED_COLUMNS = {
    ORDERS: {
        "email": (is_blank, col),
        "segment": (is_blank, col),
        "status": (is_blank, col),
        "signup_date": (is_blank, parse_date),
        "discount_pct": (is_white_space, parse_percent),
    },
    ORDER_ITEMS: {
        "category": (is_blank, col),
        "unit_price": (is_white_space, parse_price),
    },
}


def rejected_rows(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return the staged rows that cleaning rejects, unchanged, with a ``reason`` column."""
    flagged = mark_latest(
        staged, [trim(feed.key)], [*feed.version_order, feed.key], "is_latest"
    )
    reason = (
        when(is_blank(feed.key), "missing_key")
        .when(~col("is_latest"), "superseded")
        .otherwise(defect(feed))
    )
    return flagged.select(*staged.columns, reason.alias("reason")).dropna(
        subset="reason"
    )


def quarantine(model: SalesModel, store: Store) -> None:
    """Overwrite each feed's quarantine table with its rejected rows."""

    def write_rejected_rows(feed: Feed) -> None:
        store.replace(QUARANTINE_TABLES[feed], rejected_rows(model.staged(feed), feed))

    run_concurrently(store.spark, FEEDS, write_rejected_rows)
    store.commit()


def imputation_audit(staged: DataFrame, feed: Feed) -> DataFrame:
    """Count the retained rows with a blank or unparseable value, per column and load month."""

    def build_check(name: str, blank_condition: Column, parsed_value: Column) -> Column:
        unparseable = ~blank_condition & parsed_value.isNull()
        return struct(
            lit(name).alias("column_name"),
            blank_condition.alias("blank"),
            unparseable.alias("unreadable"),
        )

    checks = [
        build_check(name, check_blank(name), parse(name))
        for name, (check_blank, parse) in IMPUTED_COLUMNS[feed].items()
    ]
    return (
        get_valid_latest_versions(staged, feed)
        .withColumn("load_month", format_year_month("loaded_at"))
        .select("load_month", inline(array(checks)))
        .groupBy("column_name", "load_month")
        .agg(
            count("*").alias("kept_rows"),
            count_if("blank").alias("blank_rows"),
            count_if("unreadable").alias("unreadable_rows"),
        )
    )
