"""Evaluate the ML models on held-out data and check for target leakage."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.builders import create_df, line, order, write_tables
from tests.comparison import run_reference_sql, to_pandas
from tillhouse.analytics.customers import compute_rfm_values
from tillhouse.catalog import get_package_queries
from tillhouse.learning import cancellation, customer_outlook, queries, recommendations
from tillhouse.learning.categories import infer_categories
from tillhouse.learning.clusters import MEASURES, cluster_customers
from tillhouse.learning.demand import forecast_category_demand
from tillhouse.learning.queries import CUTOFF, FORECAST_START
from tillhouse.warehouse.model import open_model


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / num_positives / (len(labels) - num_positives)


def get_known_customer_sales(data_dir: str) -> pd.DataFrame:
    return run_reference_sql(data_dir, "valid_lines").query("customer_id != ''")


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    """Write a dataset with too little history to train a model and return its directory."""
    orders = [order(n, customer_id=n, order_date="2026-03-31") for n in "12"]
    orders.append(order("3", order_date="2026-04-01", country=None))
    lines = [line(n, n, product_id=n) for n in "123"]
    return write_tables(
        tmp_path_factory.mktemp("tiny"), stg_orders=orders, stg_order_items=lines
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "tiny_dir"])
@pytest.mark.parametrize("name", get_package_queries("learning"))
def test_predictions_are_finite_and_in_range_on_edge_case_data(
    request, spark, name, folder
):
    result = to_pandas(
        get_package_queries("learning")[name](spark, request.getfixturevalue(folder))
    )
    assert len(result) > 0
    upper_bounds = {"risk": 1, "probability": 1, "score": 1, "cluster_id": 3}
    upper_bounds |= {"predicted_value": 1e300, "forecast_units": 1e300}
    for column in upper_bounds.keys() & set(result):
        assert result[column].between(0, upper_bounds[column]).all()


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, medium_dir):
    result = to_pandas(queries.cancellation_risk(spark, medium_dir))
    orders = run_reference_sql(medium_dir, "clean_orders")
    assert sorted(result.order_id) == sorted(
        orders.order_id[orders.order_date >= CUTOFF]
    )
    assert compute_roc_auc(result.is_invalid, result.risk) >= 0.65
    assert result.risk.mean() == pytest.approx(result.is_invalid.mean(), abs=0.03)


def test_scored_order_status_does_not_leak_into_cancellation_risk(
    spark, small_dir, tmp_path
):
    def predict_risks(orders, subdir):
        result = cancellation.predict_cancellation_risk(
            orders, CUTOFF, str(tmp_path / subdir)
        )
        return dict(result.select("order_id", "risk").collect())

    orders = open_model(spark, small_dir).orders
    altered_status = when(col("order_date") >= CUTOFF, "returned").otherwise(
        col("status")
    )
    assert predict_risks(
        orders.withColumn("status", altered_status), "a"
    ) == pytest.approx(predict_risks(orders, "b"))


def test_repeat_purchase_propensity_meets_auc_and_calibration_thresholds(
    spark, medium_dir
):
    result = to_pandas(
        queries.repeat_purchase_propensity(spark, medium_dir), "customer_id"
    )
    sales = get_known_customer_sales(medium_dir)
    history = sales[sales.order_date < CUTOFF].groupby("customer_id")
    assert result.past_orders.to_dict() == history.order_id.nunique().to_dict()
    recency = history.order_date.max().map(lambda day: (CUTOFF - day).days)
    assert result.recency_days.to_dict() == recency.to_dict()
    repeat_customers = set(sales.customer_id[sales.order_date >= CUTOFF]) & set(
        result.index
    )
    assert set(result.index[result.bought_again == 1]) == repeat_customers
    assert compute_roc_auc(result.bought_again, result.probability) >= 0.8
    assert result.probability.mean() == pytest.approx(
        result.bought_again.mean(), abs=0.05
    )


def test_future_value_identifies_top_customers_and_beats_mean_baseline(
    spark, medium_dir
):
    result = to_pandas(queries.future_customer_value(spark, medium_dir), "customer_id")
    sales = get_known_customer_sales(medium_dir)
    total_spend = sales.groupby("customer_id").net_revenue.sum()
    assert (result.past_value + result.actual_value == total_spend[result.index]).all()
    actual = result.actual_value.astype(float)
    top_quintile = result.predicted_value.nlargest(len(result) // 5).index
    assert actual[top_quintile].sum() >= 0.6 * actual.sum()
    mae = (actual - result.predicted_value).abs().mean()
    assert mae <= 0.7 * (actual - actual.mean()).abs().mean()


@pytest.mark.parametrize(
    "predict",
    [
        customer_outlook.repeat_purchase_propensity,
        customer_outlook.future_customer_value,
    ],
)
def test_future_sales_do_not_leak_into_customer_predictions(spark, small_dir, predict):
    def get_predictions(lines):
        return {row.customer_id: row[-1] for row in predict(lines, CUTOFF).collect()}

    lines = open_model(spark, small_dir).valid_lines
    history = lines.where(col("order_date") < CUTOFF)
    assert get_predictions(history) == pytest.approx(get_predictions(lines))


def test_training_snapshots_cover_full_history(spark, small_dir):
    snapshots = customer_outlook.build_snapshots(
        open_model(spark, small_dir).valid_lines, CUTOFF, 91
    )
    num_days = (CUTOFF - get_known_customer_sales(small_dir).order_date.min()).days
    assert set(to_pandas(snapshots).as_of) == {
        CUTOFF - timedelta(n) for n in range(0, num_days, 91)
    }


def test_clusters_are_compact_and_deterministic(spark, medium_dir):
    customers = compute_rfm_values(open_model(spark, medium_dir).valid_lines)
    result = to_pandas(cluster_customers(customers), "customer_id")
    log_features = np.log1p(result[list(MEASURES)].astype(float).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(result.cluster_id).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (
        sq_distances[range(len(result)), result.cluster_id].sum()
        <= 0.4 * scaled_features.size
    )
    assert (sq_distances.argmin(axis=1) == result.cluster_id).mean() >= 0.98
    repartitioned_result = to_pandas(
        cluster_customers(customers.repartition(5)), "customer_id"
    )
    assert repartitioned_result.cluster_id.to_dict() == result.cluster_id.to_dict()


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    sales = get_known_customer_sales(medium_dir).query("product_id != ''")
    history = sales[sales.order_date < CUTOFF]
    purchased = history.groupby("customer_id").product_id.agg(set)
    holdout = (
        sales[sales.order_date >= CUTOFF].groupby("customer_id").product_id.agg(set)
    )
    buyer_counts = history.groupby("product_id").customer_id.nunique()
    popular = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    result = to_pandas(queries.product_recommendations(spark, medium_dir))
    recommended = result.groupby("customer_id").product_id.agg(set)
    repeat_customers = holdout.index.intersection(purchased.index)
    hits = sum(
        bool(recommended[customer] & holdout[customer]) for customer in repeat_customers
    )
    baseline_hits = sum(
        bool(
            holdout[customer].intersection(
                [p for p in popular if p not in purchased[customer]][:10]
            )
        )
        for customer in repeat_customers
    )
    assert hits > 1.2 * baseline_hits


def test_recommendations_are_exact_top_k_of_unpurchased_products(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(recommendations, "PIECE_ROWS", 16)
    lines = open_model(spark, small_dir).valid_lines
    history = get_known_customer_sales(small_dir).query(
        "product_id != '' and order_date < @CUTOFF"
    )
    purchased = history.groupby("customer_id").product_id.agg(set)
    catalogue = set(history.product_id)

    def recommend_by_customer(lines_df, k):
        result = to_pandas(recommendations.recommend(lines_df, CUTOFF, k))
        return dict(iter(result.sort_values("list_position").groupby("customer_id")))

    full_rankings = recommend_by_customer(
        lines.where(col("order_date") < CUTOFF), len(catalogue)
    )
    top_k = recommend_by_customer(lines, 10)
    assert top_k.keys() == {
        customer for customer in purchased.index if catalogue - purchased[customer]
    }
    for customer, recs in top_k.items():
        assert (
            set(full_rankings[customer].product_id) == catalogue - purchased[customer]
        )
        assert (
            list(recs.score) == sorted(full_rankings[customer].score, reverse=True)[:10]
        )
        assert list(recs.list_position) == list(range(1, recs.product_id.nunique() + 1))
        assert purchased[customer].isdisjoint(recs.product_id)


def test_recommendations_are_independent_of_chunk_and_tile_size(
    spark, small_dir, monkeypatch
):
    expected = sorted(queries.product_recommendations(spark, small_dir).collect())
    monkeypatch.setattr(recommendations, "PIECE_ROWS", 3)
    monkeypatch.setattr("tillhouse.operators.cooccurrence.TILE_ITEMS", 4)
    assert (
        sorted(queries.product_recommendations(spark, small_dir).collect()) == expected
    )


def test_future_sales_do_not_leak_into_demand_forecast(spark, small_dir):
    def get_forecast(lines):
        result = forecast_category_demand(lines, model.products, FORECAST_START)
        return {row[:2]: row.forecast_units for row in result.collect()}

    model = open_model(spark, small_dir)
    history = model.valid_lines.where(col("order_date") < FORECAST_START)
    assert get_forecast(history) == pytest.approx(get_forecast(model.valid_lines))


def test_demand_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    result = to_pandas(queries.category_demand_forecast(spark, medium_dir))
    sales = run_reference_sql(medium_dir, "sales_analysis").query("is_valid_sale == 1")
    units = sales.groupby(["category", "order_date"]).quantity.sum().to_dict()
    assert (
        len(result) == 28 * sales.category[sales.order_date < FORECAST_START].nunique()
    )
    for row in result.itertuples():
        seasonal_lag = pd.Timedelta(
            weeks=1 + (row.full_date - FORECAST_START).days // 7
        )
        assert row.actual_units == units.get((row.category, row.full_date), 0)
        assert row.naive_units == units.get(
            (row.category, row.full_date - seasonal_lag), 0
        )
    errors = (
        result[["forecast_units", "naive_units"]]
        .sub(result.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units < 0.8 * errors.naive_units


def test_category_inference_meets_accuracy_threshold(spark, medium_dir):
    result = to_pandas(queries.infer_product_category(spark, medium_dir))
    labelled = result.query("category != 'sin categoría'")
    assert (labelled.predicted_category == labelled.category).mean() >= 0.9
    assert result.confidence.between(0, 1).all()
    assert set(result.predicted_category) <= set(labelled.category)


def test_product_label_does_not_leak_into_its_predicted_category(spark):
    def predict_category(products):
        result = infer_categories(
            create_df(spark, products, "product_id product_name category")
        )
        return result.where("product_id = 'x'").first()[2:]

    train_rows = [
        ("1", "Red Pan", "Kitchen"),
        ("2", "Big Pan", "Kitchen"),
        ("3", "Red Ball", "Toys"),
    ]
    labels = ["Kitchen", "Toys", "Its Own", "sin categoría"]
    (prediction,) = {
        predict_category([*train_rows, ("x", "UNIQUE PAN", label)]) for label in labels
    }
    assert prediction[0] == "Kitchen"
    assert predict_category([("x", "Pan", "Kitchen")]) == (None, None)
