"""Probabilistic entity resolution of customer accounts by name, address and email.

Match weights sum to the log10 odds that two accounts belong to the same person (Fellegi and
Sunter, 1969). Rarer values carry more weight: accounts sharing a rare name in a small town are
merged, while those sharing a common name in a large city are not. All orders are used, so
historical addresses and emails are included. Matching ignores case and accents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    isnull,
    least,
    levenshtein,
    lit,
    log10,
    max_by,
    struct,
    when,
)

from tillhouse.analytics.identity import (
    LOCATION_COLUMNS,
    find_shared_emails,
    add_component_id,
)
from tillhouse.functions.numbers import sum_money
from tillhouse.functions.text import fold, is_blank
from tillhouse.operators.joins import skew_join
from tillhouse.operators.rows import keep_latest, drop_missing_keys
from tillhouse.operators.similarity import MAX_EDITS, find_similar_texts
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.model import SalesModel

# Link accounts when the match odds are at least 10:1.
MIN_MATCH_WEIGHT = 1.0
# An email shared by exactly two accounts gives odds of 100:1 on its own.
EMAIL_MATCH_WEIGHT = 2.0
# Each edit between two names divides the match odds by about three.
EDIT_PENALTY = 0.5
# A name mismatch outweighs a shared email, since household members may share one.
DIFFERENT_NAME_PENALTY = 3.0
# Smoothing term added to the account count, so values can still be rare in small datasets.
PRIOR_ACCOUNTS = 1000

NAME_COLUMNS = ("first_name", "last_name")


def resolve_entities(model: SalesModel) -> DataFrame:
    """Map each account to its entity: smallest id, latest name, total orders and lifetime value."""
    profiles = _build_profiles(model.orders)
    links = _link_by_email(profiles, model).union(_link_by_name(profiles))
    accounts = drop_missing_keys(model.customer_kpis, "customer_id")
    members = materialize(add_component_id(accounts, links, "entity_id"))
    has_name = ~is_blank("first_name") & ~is_blank("last_name")
    name_priority = struct(has_name, "last_order_date", "customer_id")
    entities = members.groupBy("entity_id").agg(
        *[max_by(c, name_priority).alias(c) for c in NAME_COLUMNS],
        count("*").alias("entity_accounts"),
        F.sum("total_orders").alias("entity_orders"),
        sum_money("lifetime_value").alias("entity_lifetime_value"),
    )
    account_values = members.select("customer_id", "lifetime_value", "entity_id")
    return skew_join(account_values, entities, "entity_id")


def _build_profiles(orders: DataFrame) -> DataFrame:
    """Return each account's email, name and location variants, with name and location weights."""
    raw_profiles = (
        drop_missing_keys(orders, "customer_id")
        .groupBy("customer_id", "email", *NAME_COLUMNS, *LOCATION_COLUMNS)
        .agg(F.max("order_date").alias("last_used"))
    )
    normalized = materialize(
        raw_profiles.withColumns(
            {c: fold(c) for c in (*NAME_COLUMNS, *LOCATION_COLUMNS)}
        )
    )
    account_count = normalized.select("customer_id").distinct().count()
    profiles = normalized
    for label, columns in {
        "first": NAME_COLUMNS[:1],
        "last": NAME_COLUMNS[1:],
        "place": LOCATION_COLUMNS,
    }.items():
        idf = log10((account_count + PRIOR_ACCOUNTS) / count_distinct("customer_id"))
        weights = (
            drop_missing_keys(normalized, *columns)
            .groupBy(*columns)
            .agg(idf.alias(label))
        )
        profiles = skew_join(profiles, weights, *columns, how="left")
    return materialize(
        profiles.select(
            "customer_id",
            "email",
            "last_used",
            *LOCATION_COLUMNS,
            concat_ws(" ", *NAME_COLUMNS).alias("name"),
            (col("first") + col("last")).alias("name_evidence"),
            # Without a shared email, the prior odds of a match are 1 / account_count.
            (col("place") - log10(lit(account_count))).alias("place_evidence"),
        )
    )


def _compute_name_match_weight(distance: Column) -> Column:
    """Compute the name match weight from edit distance, which is negative beyond the edit limit."""
    is_missing = isnull("name_evidence_a") | isnull("name_evidence_b")
    match_weight = least("name_evidence_a", "name_evidence_b") - distance * EDIT_PENALTY
    return (
        when(is_missing, 0.0)
        .when(distance < 0, -DIFFERENT_NAME_PENALTY)
        .otherwise(match_weight)
    )


def _alias_join_side(df: DataFrame, suffix: str, *shared_columns: str) -> DataFrame:
    suffixed_columns = [
        col(name).alias(f"{name}_{suffix}")
        for name in ("customer_id", "name", "name_evidence")
    ]
    return df.select(*shared_columns, *suffixed_columns)


def _link_by_email(profiles: DataFrame, model: SalesModel) -> DataFrame:
    """Link accounts sharing an email if the combined email and name weight meets the threshold."""
    latest_profiles = keep_latest(
        profiles, ["customer_id", "email"], ["last_used", "name", "name_evidence"]
    )
    shared_emails = find_shared_emails(latest_profiles, model.rules)
    pairs = _alias_join_side(shared_emails, "a", "email", "holders").join(
        _alias_join_side(shared_emails, "b", "email"), "email"
    )
    name_weight = _compute_name_match_weight(levenshtein("name_a", "name_b", MAX_EDITS))
    match_weight = EMAIL_MATCH_WEIGHT - log10(col("holders") - 1) + name_weight
    return pairs.filter(match_weight >= MIN_MATCH_WEIGHT).select(
        "customer_id_a", "customer_id_b"
    )


def _link_by_name(profiles: DataFrame) -> DataFrame:
    """Link exact and fuzzy name matches in a location, via one representative account per name."""
    complete_profiles = profiles.dropna(subset=["name_evidence", "place_evidence"])
    candidates = complete_profiles.filter(
        col("name_evidence") + col("place_evidence") >= MIN_MATCH_WEIGHT
    )
    names = materialize(
        candidates.groupBy(*LOCATION_COLUMNS, "name").agg(
            *[
                F.min(c).alias(c)
                for c in ("customer_id", "name_evidence", "place_evidence")
            ]
        )
    )
    representatives = names.select(
        *LOCATION_COLUMNS, "name", col("customer_id").alias("first_bearer")
    )
    exact_links = skew_join(
        candidates, representatives, *LOCATION_COLUMNS, "name"
    ).select("customer_id", "first_bearer")

    pairs = find_similar_texts(names, "name", LOCATION_COLUMNS)
    pairs = skew_join(
        pairs,
        _alias_join_side(names, "a", *LOCATION_COLUMNS, "place_evidence"),
        *LOCATION_COLUMNS,
        "name_a",
    )
    pairs = skew_join(
        pairs,
        _alias_join_side(names, "b", *LOCATION_COLUMNS),
        *LOCATION_COLUMNS,
        "name_b",
    )
    match_weight = col("place_evidence") + _compute_name_match_weight(col("distance"))
    fuzzy_links = pairs.filter(match_weight >= MIN_MATCH_WEIGHT).select(
        "customer_id_a", "customer_id_b"
    )
    return exact_links.union(fuzzy_links)
