"""Clean staged text into typed tables with one row per order and per order line.

Deduplication runs before validation. If a record's latest version is invalid, the record is
dropped, with no fallback to an older version.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, lower, trim, upper, when

from tillhouse.feeds import ORDER_ITEMS, ORDERS, Feed
from tillhouse.functions.dates import parse_date
from tillhouse.functions.numbers import (
    zero_if_null,
    parse_percent,
    parse_price,
    parse_quantity,
)
from tillhouse.functions.text import capitalize, fill_blank, is_blank, trim_to_empty
from tillhouse.operators.rows import keep_latest, drop_missing_keys, sift_latest
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.session import reusable


def filter_keyed_versions(staged: DataFrame, feed: Feed) -> DataFrame:
    """Trim the feed's key column and drop staged rows with a missing key."""
    return drop_missing_keys(staged.withColumn(feed.key, trim(feed.key)), feed.key)


def get_latest_versions(
    staged: DataFrame, feed: Feed, sifted: bool = False
) -> DataFrame:
    """Return the latest raw version per key by load time, breaking ties by greatest values.

    ``sifted`` gives the same result with a smaller shuffle, at the cost of two extra input scans.
    """
    deduplicate = sift_latest if sifted else keep_latest
    return deduplicate(
        filter_keyed_versions(staged, feed), [feed.key], feed.version_order
    )


@reusable
def defect(feed: Feed) -> Column:
    """Return the rejection reason for a raw version, or null if it is valid."""
    if feed is ORDERS:
        return when(parse_date("order_date").isNull(), "bad_order_date")
    is_invalid_quantity = zero_if_null(parse_quantity("quantity")) < 1
    return when(is_blank("order_id"), "missing_order_id").when(
        is_invalid_quantity, "bad_quantity"
    )


def get_valid_latest_versions(
    staged: DataFrame, feed: Feed, sifted: bool = False
) -> DataFrame:
    """Return the latest raw version per key, dropping those that fail validation."""
    return get_latest_versions(staged, feed, sifted).filter(defect(feed).isNull())


def clean_status(rules: Rules = DEFAULT_RULES) -> Column:
    """Trim and lowercase the raw ``status``, filling blanks with the default."""
    return fill_blank(lower("status"), lit(rules.default_status))


def clean_email(rules: Rules = DEFAULT_RULES) -> Column:
    """Trim and lowercase the raw ``email``, imputing a recognisable placeholder for blanks."""
    imputed_email = concat(
        lit(rules.imputed_email_prefix),
        trim_to_empty("customer_id"),
        lit(rules.imputed_email_suffix),
    )
    return fill_blank(lower("email"), imputed_email)


def is_imputed_email(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a clean ``email`` is an imputed placeholder."""
    return col("email").endswith(rules.imputed_email_suffix)


def clean_orders(
    staged: DataFrame, rules: Rules = DEFAULT_RULES, *, sifted: bool = False
) -> DataFrame:
    """Return one standardised, typed row per order whose latest version has a valid date.

    A missing customer id becomes an empty string, so downstream joins keep the order's revenue.
    """
    return get_valid_latest_versions(staged, ORDERS, sifted).select(
        *_clean_order_columns(rules)
    )


def clean_order_items(
    staged: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *,
    keep_load_time: bool = False,
    sifted: bool = False,
) -> DataFrame:
    """Return one typed row per line whose latest version has an order id and a positive quantity.

    An unparseable price becomes 0. Zero and negative prices are kept, as are unmatched lines.
    """
    load_time_columns = ["loaded_at"] if keep_load_time else []
    return get_valid_latest_versions(staged, ORDER_ITEMS, sifted).select(
        *_clean_item_columns(rules), *load_time_columns
    )


@reusable
def _clean_order_columns(rules: Rules) -> tuple[Column | str, ...]:
    return (
        "order_id",
        trim_to_empty("customer_id").alias("customer_id"),
        capitalize("first_name").alias("first_name"),
        capitalize("last_name").alias("last_name"),
        clean_email(rules).alias("email"),
        capitalize("city").alias("city"),
        upper(trim("country")).alias("country"),
        parse_date("signup_date").alias("signup_date"),
        fill_blank("segment", lit(rules.default_segment)).alias("segment"),
        parse_date("order_date").alias("order_date"),
        clean_status(rules).alias("status"),
        zero_if_null(parse_percent("discount_pct")).alias("discount_pct"),
    )


@reusable
def _clean_item_columns(rules: Rules) -> tuple[Column | str, ...]:
    return (
        "order_item_id",
        trim("order_id").alias("order_id"),
        trim_to_empty("product_id").alias("product_id"),
        trim("product_name").alias("product_name"),
        fill_blank("category", lit(rules.default_category)).alias("category"),
        parse_quantity("quantity").alias("quantity"),
        zero_if_null(parse_price("unit_price")).alias("unit_price"),
    )
