"""Compute the four measures and the revenue charts for many slicer selections at once.

Segment, country, year and status are order-level attributes, so order counts are additive across
them. Only the category can vary within an order. Orders are therefore counted once per category
filter, and every other slicer combination is rolled up from those small pre-aggregates.

``lines`` are fact rows with ``is_valid_sale`` and their product's ``category``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    array_sort,
    coalesce,
    col,
    equal_null,
    explode,
    grouping,
    inline,
    isnull,
    lit,
    struct,
    when,
    year,
)

from tillhouse.operators.joins import skew_join
from tillhouse.operators.sizing import small_tasks, estimate_task_count
from tillhouse.reporting.dashboard import GRAINS, period_start
from tillhouse.reporting.measures import (
    compute_measures,
    net_revenue,
    aggregate_order_totals,
    sum_order_totals,
)
from tillhouse.sources.scratch import materialize

# Maps each slicer column to the array column that holds its values in a saved selection.
SLICERS = {
    "segment": "segments",
    "country": "countries",
    "category": "categories",
    "year": "order_years",
    "status": "statuses",
}
ORDER_SLICERS = tuple(name for name in SLICERS if name != "category")


def slicer_cube(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the measures for every grouping set of the five slicers.

    ``rolled_up`` is a bitmask of the rolled-up slicers, from 16 for segment to 1 for status.
    """
    base_totals = aggregate_order_totals(
        _aggregate_order_categories(lines, customers), "category", *ORDER_SLICERS
    )
    rollup_mask = lit(0)
    for name in SLICERS:
        is_rolled_up = isnull(name) if name == "category" else grouping(name)
        rollup_mask = rollup_mask * 2 + is_rolled_up.cast("int")
    grouping_sets = [["category"]]
    for name in ORDER_SLICERS:
        grouping_sets += [[*grouping_set, name] for grouping_set in grouping_sets]
    grouped = base_totals.groupingSets(grouping_sets, *SLICERS)
    cube = grouped.agg(rollup_mask.alias("rolled_up"), *sum_order_totals())
    return compute_measures(cube, "rolled_up", *SLICERS)


def sliced_cards(
    lines: DataFrame, customers: DataFrame, selections: DataFrame
) -> DataFrame:
    """Compute the measures for each saved selection. A null or empty array applies no filter."""
    scoped_selections = selections.withColumn("scope", _category_scope())
    scopes = scoped_selections.groupBy("scope").agg(
        F.min("selection_id").alias("scope_id")
    )
    scope_categories = scopes.select("scope_id", explode("scope").alias("member"))

    in_scope = _aggregate_order_categories(lines, customers).join(
        scope_categories, equal_null("category", "member")
    )
    base_totals = aggregate_order_totals(in_scope, "scope_id", *ORDER_SLICERS)
    filtered = _filter_by_order_slicers(
        skew_join(
            base_totals, skew_join(scoped_selections, scopes, "scope"), "scope_id"
        )
    )
    totals = filtered.groupBy("selection_id").agg(*sum_order_totals())
    return compute_measures(
        selections.join(totals, "selection_id", "left"), "selection_id"
    )


def sliced_charts(
    lines: DataFrame, customers: DataFrame, selections: DataFrame
) -> DataFrame:
    """Compute net revenue by period, by segment, and by category and month for each selection.

    Revenue is additive, so lines are pre-aggregated by day and slicer before joining selections.
    """
    customer_revenue = net_revenue(
        lines, "customer_id", "category", "status", "order_date"
    )
    enriched = skew_join(customer_revenue, customers, "customer_id")
    daily_revenue = net_revenue(
        enriched.withColumn("year", year("order_date")), *SLICERS, "order_date"
    )
    scoped_revenue = daily_revenue.withColumn(
        "scope", explode(array("category", lit(None)))
    )
    selection_categories = selections.withColumn("member", explode(_category_scope()))
    filtered = _filter_by_order_slicers(
        scoped_revenue.join(selection_categories, equal_null("scope", "member"))
    )
    null_label = lit(None).cast("string")
    null_period = lit(None).cast("date")
    axes = {grain: (null_label, period_start(grain)) for grain in GRAINS}
    axes["segment"] = col("segment"), null_period
    axes["matrix"] = col("category"), period_start("month")
    chart_keys = [
        struct(
            lit(chart).alias("chart"), label.alias("label"), start.alias("period_start")
        )
        for chart, (label, start) in axes.items()
    ]
    chart_rows = filtered.select(
        "selection_id", inline(array(chart_keys)), "net_revenue"
    )
    return net_revenue(chart_rows, "selection_id", "chart", "label", "period_start")


def _category_scope() -> Column:
    """Return a selection's distinct categories. As in the sales rows, null means all categories."""
    categories = array_sort(array_distinct(array_compact("categories")))
    return when(_is_non_empty("categories"), categories).otherwise(array(lit(None)))


def _filter_by_order_slicers(df: DataFrame) -> DataFrame:
    """Keep the rows that match the order-level slicers of their joined selection."""
    for name in ORDER_SLICERS:
        df = df.filter(
            ~_is_non_empty(SLICERS[name]) | array_contains(SLICERS[name], col(name))
        )
    return df


def _is_non_empty(array_column: str) -> Column:
    return coalesce(array_size(array_column), lit(0)) > 0


def _aggregate_order_categories(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return revenue and slicers per order and category, repeated under null for all categories.

    Rows are repartitioned by order into partitions of bounded size. Expansion by category filter
    and order counting then run within each partition, so only the aggregates are shuffled.
    """
    order_columns = ["order_id", "is_valid_sale"]
    with_year = lines.withColumn("year", year("order_date"))
    revenue = net_revenue(
        with_year, *order_columns, "customer_id", "year", "status", "category"
    )
    enriched = skew_join(revenue, customers, "customer_id").select(
        *order_columns, *SLICERS, "net_revenue"
    )
    with small_tasks(lines):
        materialized = materialize(enriched)
    partitioned = materialized.repartition(
        estimate_task_count(2 * materialized.count()), "order_id"
    )
    return partitioned.withColumn("category", explode(array("category", lit(None))))
