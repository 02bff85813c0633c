"""Test the physical plan properties that jobs need to scale to large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.catalog import get_package_queries
from tillhouse.operators.joins import skew_join
from tillhouse.operators.rows import keep_latest
from tillhouse.plans import layers, lookups
from tillhouse.reporting import queries
from tillhouse.sources.store import Store
from tillhouse.warehouse.tables import FACT_SALES


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def cluster_like(spark):
    """Return a session configured to plan small inputs as if they were terabyte-scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    return session


def test_skew_join_splits_hot_key_when_plain_join_does_not(cluster_like):
    fact_df = cluster_like.range(0, 200_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    dimension_df = keep_latest(fact_df, ["key"], ["id"]).withColumnRenamed(
        "id", "latest"
    )

    def has_skew_split(joined_df: DataFrame) -> bool:
        result_df = (
            joined_df.groupBy("key")
            .agg(expr("max(latest - id) AS gap"))
            .filter("gap > 0")
        )
        assert result_df.collect() == [(0, 199_998)]
        return "skew=true" in get_executed_plan(result_df)

    assert not has_skew_split(fact_df.join(dimension_df, "key"))
    assert has_skew_split(skew_join(fact_df, dimension_df, "key"))


def test_skewed_month_partition_is_written_by_multiple_tasks(cluster_like, tmp_path):
    id_exprs = [f"string(id) AS {name}" for name in FACT_SALES.lookup_columns]
    store = Store(cluster_like, tmp_path)
    df = cluster_like.range(0, 50_000, 1, 8).selectExpr(
        "DATE '2024-01-01' AS order_date", *id_exprs
    )
    store.replace(FACT_SALES, df)
    assert len(store.read(FACT_SALES).inputFiles()) == 8


@pytest.mark.parametrize("name", get_package_queries("warehouse"))
def test_layers_deduplicate_before_the_shuffle_and_stay_in_the_jvm(
    cluster_like, small_dir, name
):
    plan = get_executed_plan(
        get_package_queries("warehouse")[name](cluster_like, small_dir)
    )
    assert plan.count("Window [") == plan.count("row_number(), 1, Partial") > 0
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|Arrow", plan)


def test_fact_table_scan_uses_column_pruning_and_predicate_pushdown(
    spark, small_dir, tmp_path
):
    store = Store(spark, tmp_path)
    layers.link_staging(store, small_dir)
    layers.build_tables(store, [FACT_SALES])
    store.commit()
    plan = get_executed_plan(queries.monthly_growth(spark, store.root))
    assert "Join" not in plan
    assert (
        "ReadSchema: struct<order_date:date,net_revenue:decimal(22,2),status:string>"
        in plan
    )
    assert "EqualTo(customer_id,7)" in get_executed_plan(
        lookups.get_lines_by_id(store, "customer_id", "7")
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("revenue_by_segment", 7), ("category_month_matrix", 10), ("customer_detail", 7)],
)
def test_preaggregated_inputs_are_joined_without_extra_shuffles(
    cluster_like, small_dir, name, shuffles
):
    result_df = get_package_queries("reporting")[name](cluster_like, small_dir)
    result_df.collect()
    final_plan = get_executed_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("- Exchange hashpartitioning") == shuffles


def test_saved_selections_use_broadcast_join(spark, small_dir):
    result_df = queries.sliced_executive_cards(spark, small_dir)
    result_df.collect()
    assert re.search(
        r"BroadcastHashJoin \[coalesce\(category", get_executed_plan(result_df)
    )


def test_dashboard_parses_each_export_once(spark, small_dir, monkeypatch):
    original_replace, plans = Store.replace, []

    def capture_plan_and_replace(store: Store, table, df: DataFrame) -> None:
        plans.append(get_executed_plan(df))
        original_replace(store, table, df)

    monkeypatch.setattr(Store, "replace", capture_plan_and_replace)
    get_package_queries("plans")["refresh_dashboard"](spark, small_dir)
    assert len(plans) == 8 and not any("FileScan csv" in plan for plan in plans)
