"""Duplicate account detection by shared email or fuzzy name matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    least,
    lower,
    pmod,
    xxhash64,
)

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.operators.rows import drop_missing_keys
from tillhouse.operators.similarity import find_similar_texts
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.cleaning import is_imputed_email

# An email used by more customers than this is treated as a placeholder entered at checkout.
MAX_EMAIL_HOLDERS = 20
# Target hash bucket (tile) size when pairing accounts with the same name and city.
ACCOUNTS_PER_TILE = 256

LOCATION_COLUMNS = ("country", "city")


def find_shared_emails(
    customer_emails: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep rows whose email is shared with another account and is not imputed or a placeholder.

    Expects one row per ``customer_id`` and ``email``. Adds the email's account count (``holders``)
    and smallest customer id (``first_holder``).
    """
    non_imputed = customer_emails.filter(~is_imputed_email(rules))
    shared_emails = (
        non_imputed.groupBy("email")
        .agg(count("*").alias("holders"), F.min("customer_id").alias("first_holder"))
        .filter(col("holders").between(2, MAX_EMAIL_HOLDERS))
    )
    return skew_join(non_imputed, shared_emails, "email")


def add_component_id(accounts: DataFrame, links: DataFrame, column: str) -> DataFrame:
    """Add the smallest ``customer_id`` in each account's connected component (its own if none)."""
    components = connected_components(links.toDF("src", "dst")).toDF(
        "customer_id", column
    )
    joined = accounts.join(components, "customer_id", "left")
    return joined.withColumn(column, coalesce(column, "customer_id"))


def build_identity_groups(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Assign each customer to a group linked by shared emails, with its size and order count."""
    customer_emails = materialize(
        drop_missing_keys(orders, "customer_id").groupBy("customer_id", "email").count()
    )
    links = find_shared_emails(customer_emails, rules).select(
        "customer_id", "first_holder"
    )
    accounts = customer_emails.groupBy("customer_id").agg(
        F.sum("count").alias("orders")
    )
    members = add_component_id(accounts, links, "group_id")
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("orders").alias("group_orders")
    )
    return skew_join(members.drop("orders"), groups, "group_id")


def find_similar_customer_pairs(customers: DataFrame) -> DataFrame:
    """Find customer pairs in the same city whose lowercase names are at most two edits apart.

    Matching runs on distinct names, and the matches are then expanded to account pairs.
    """
    complete_customers = drop_missing_keys(
        customers, "customer_id", "first_name", "last_name", *LOCATION_COLUMNS
    )
    full_name = lower(concat_ws(" ", "first_name", "last_name")).alias("name")
    accounts = materialize(
        complete_customers.select("customer_id", *LOCATION_COLUMNS, full_name)
    )
    name_counts = accounts.groupBy(*LOCATION_COLUMNS, "name").count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        *LOCATION_COLUMNS, "name AS name_a", "name AS name_b", "0 AS distance"
    )
    name_pairs = find_similar_texts(name_counts, "name", LOCATION_COLUMNS).unionByName(
        exact_matches
    )

    salted = skew_join(accounts, name_counts, *LOCATION_COLUMNS, "name").withColumn(
        "tile", pmod(xxhash64("customer_id"), ceil(col("count") / ACCOUNTS_PER_TILE))
    )
    left = accounts.selectExpr(
        *LOCATION_COLUMNS, "name AS name_a", "customer_id AS one"
    )
    right = salted.selectExpr(
        *LOCATION_COLUMNS, "name AS name_b", "tile", "customer_id AS other"
    )
    pairs = skew_join(
        name_pairs, right.drop("other").distinct(), *LOCATION_COLUMNS, "name_b"
    )
    pairs = skew_join(pairs, left, *LOCATION_COLUMNS, "name_a").repartition(
        "name_b", "tile"
    )
    return (
        skew_join(pairs, right, *LOCATION_COLUMNS, "name_b", "tile")
        .filter("distance > 0 OR one < other")
        .select(
            least("one", "other").alias("customer_a"),
            greatest("one", "other").alias("customer_b"),
            *LOCATION_COLUMNS,
            col("distance").alias("name_distance"),
        )
    )
