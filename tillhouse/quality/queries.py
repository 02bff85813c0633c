"""Data-quality reports exposed as queries over a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import ORDERS, Feed, union_feeds
from tillhouse.quality import (
    cleaning_audit,
    counts,
    deliveries,
    files,
    integrity,
    sampling,
    staging,
)
from tillhouse.sources.datasets import read_archive
from tillhouse.sources.store import create_scratch_store
from tillhouse.warehouse.model import open_model


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the source files for invalid headers, wrong field counts and duplicate contents."""
    return union_feeds(
        lambda feed: files.audit_files(read_archive(spark, data_dir, feed), feed)
    )


def staging_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows of each feed."""
    return counts.staging_counts(open_model(spark, data_dir))


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows before and after cleaning, and the orders with an imputed email."""
    return counts.cleaning_counts(open_model(spark, data_dir))


def star_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each dimension table and the fact table."""
    return counts.star_counts(open_model(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing and duplicate keys that would violate each feed's primary key."""
    return _run_for_both_feeds(spark, data_dir, staging.key_violations)


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank, distinct and overlong values in every staged string column."""
    return _run_for_both_feeds(spark, data_dir, staging.column_profile)


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys whose latest load has conflicting versions that required a tie-break."""
    return _run_for_both_feeds(spark, data_dir, staging.redelivery_conflicts)


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning replaced with a default, zero or null, per load month."""
    return _run_for_both_feeds(spark, data_dir, cleaning_audit.imputation_audit).drop(
        "feed"
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the staged rows that cleaning rejects, and list them with the reason."""
    store = create_scratch_store(spark, "quarantine")
    cleaning_audit.quarantine(open_model(spark, data_dir), store)

    def read_quarantine(feed: Feed) -> DataFrame:
        rejected = store.read(cleaning_audit.QUARANTINE_TABLES[feed])
        return rejected.select(
            rejected[feed.key].alias("raw_key"), "loaded_at", "reason"
        )

    return union_feeds(read_quarantine)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines without an order, orders without lines, and facts without a dimension row."""
    return integrity.orphan_rows(open_model(spark, data_dir))


def implausible_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean orders with an out-of-range discount, post-order signup or malformed email."""
    return integrity.implausible_orders(open_model(spark, data_dir).orders)


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a non-positive or outlier price, since cleaning has no range check."""
    return integrity.unit_price_outliers(open_model(spark, data_dir).items)


def late_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival lag per order month, to help decide when a month can be closed."""
    model = open_model(spark, data_dir)
    return deliveries.late_arrival_lag(model.staged(ORDERS), model.orders)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean duration of order status transitions between loads."""
    model = open_model(spark, data_dir)
    return deliveries.status_transitions(model.staged(ORDERS), model.rules)


def order_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 2% sample of orders per month to audit against the source."""
    return sampling.draw_audit_sample(open_model(spark, data_dir).orders)


def _run_for_both_feeds(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[DataFrame, Feed], DataFrame],
) -> DataFrame:
    model = open_model(spark, data_dir)
    return union_feeds(lambda feed: report_fn(model.staged(feed), feed))
