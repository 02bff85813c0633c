"""Validate approximate aggregates, sampling and graph algorithms against exact results."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.comparison import run_reference_sql, to_pandas
from tillhouse.analytics import queries
from tillhouse.quality.sampling import draw_audit_sample
from tillhouse.warehouse.model import open_model


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def valid_sales(data_dir) -> pd.DataFrame:
    sales = run_reference_sql(data_dir, "sales_analysis").query("is_valid_sale == 1")
    return sales.assign(sales_month=sales.order_date.map("{:%Y-%m}".format))


def assert_counts_are_close(estimates, exact):
    errors = np.abs(np.subtract(estimates, exact))
    exact = np.array(exact)
    assert np.mean(errors <= np.maximum(0.05 * exact, 2)) >= 0.95
    assert np.all(errors <= np.maximum(0.15 * exact, 3))
    assert np.all(errors[exact <= 1] == 0)


def test_sales_volume_rolls_up_without_double_counting(spark, data_dir, valid_sales):
    result = to_pandas(queries.approx_sales_volume(spark, data_dir))
    cols_by_grain = {
        "month_category": ["sales_month", "category"],
        "month": ["sales_month"],
    }
    cols_by_grain |= {"category": ["category"], "total": []}
    for grain, group_cols in cols_by_grain.items():
        groups = valid_sales.assign(grain=grain).groupby(["grain", *group_cols])
        actual = (
            result[result.grain == grain].set_index(["grain", *group_cols]).sort_index()
        )
        assert actual.units.to_dict() == groups.quantity.sum().to_dict()
        for entity in ("order", "customer", "product"):
            assert_counts_are_close(
                actual[f"approx_{entity}s"], groups[f"{entity}_id"].nunique()
            )


def test_approx_active_customers_are_close_to_exact_counts(spark, data_dir):
    result = to_pandas(queries.approx_active_customers(spark, data_dir)).sort_values(
        "full_date"
    )
    orders = run_reference_sql(data_dir, "clean_orders").query("customer_id != ''")
    assert list(result.full_date) == sorted(
        run_reference_sql(data_dir, "dim_date").full_date
    )
    buyers = orders.groupby("order_date").customer_id.agg(list).to_dict()
    assert list(result.day_orders) == [
        len(buyers.get(day, [])) for day in result.full_date
    ]
    for window_days in (30, 365):
        exact = [
            len(
                set().union(
                    *(
                        buyers.get(day - timedelta(lag), [])
                        for lag in range(window_days)
                    )
                )
            )
            for day in result.full_date
        ]
        assert_counts_are_close(result[f"approx_customers_{window_days}d"], exact)


def test_order_value_quantiles_are_within_half_a_percentile(
    spark, data_dir, valid_sales
):
    totals = valid_sales.groupby(["segment", "year", "order_id"]).net_revenue.sum()
    groups = {
        key: sorted(values) for key, values in totals.groupby(["segment", "year"])
    }
    result = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(result) == len(groups)
    for row in result:
        values = groups[row.segment, row.year]
        assert row.total_orders == len(values)
        assert (row.min_value, row.max_value) == (values[0], values[-1])
        assert list(row[3:]) == sorted(row[3:])
        for estimate, per_mille in ((row.p50, 500), (row.p90, 900), (row.p99, 990)):
            low, high = (
                math.ceil(len(values) * (per_mille + tol) / 1000) - 1 for tol in (-5, 5)
            )
            assert values[low] <= estimate <= values[high]


def test_approx_best_sellers_are_within_error_bounds(spark, data_dir, valid_sales):
    result = to_pandas(
        queries.approx_best_sellers(spark, data_dir), "year", "product_id"
    )
    units = valid_sales.groupby(["year", "product_id"]).quantity.sum()
    totals = units.groupby("year").transform("sum")
    assert set(units.index[units >= 0.005 * totals]) <= set(result.index)
    assert set(result.index) <= set(units.index[units >= 0.004 * totals])
    assert (result.year_units == totals[result.index]).all()
    assert (
        (result.approx_units - units[result.index]).abs() <= 0.001 * result.year_units
    ).all()


def test_audit_sample_has_exact_size_and_is_unbiased_and_deterministic(
    spark, medium_dir
):
    orders = open_model(spark, medium_dir).orders
    sample = to_pandas(draw_audit_sample(orders))
    population = to_pandas(orders)
    stratum_sizes = population.groupby(
        population.order_date.map("{:%Y-%m}".format)
    ).size()
    sample_by_month = sample.groupby("order_month")
    assert (
        sample_by_month.order_id.nunique().to_dict()
        == np.ceil(stratum_sizes / 50).to_dict()
    )
    assert sample_by_month.weight.sum().to_dict() == pytest.approx(
        stratum_sizes.to_dict()
    )
    days = population.set_index("order_id").order_date.map(
        lambda order_date: order_date.day
    )
    sample_mean = np.average(days[sample.order_id], weights=sample.weight)
    assert abs(sample_mean - days.mean()) < 5 * days.std() / math.sqrt(len(sample))
    assert set(to_pandas(draw_audit_sample(orders.repartition(5))).order_id) == set(
        sample.order_id
    )


def test_product_communities_have_high_and_locally_optimal_modularity(
    spark, medium_dir
):
    result = to_pandas(queries.product_communities(spark, medium_dir))
    edges = run_reference_sql(medium_dir, "basket_pairs")
    assert sorted(result.product_id) == sorted({*edges.product_a, *edges.product_b})
    members = result.groupby("community_id").product_id
    assert (result.community_id == members.transform("min")).all()
    assert (result.community_size == members.transform("size")).all()
    community = result.set_index("product_id").community_id
    label_a = edges.product_a.map(community)
    label_b = edges.product_b.map(community)
    weights = edges.pair_orders / edges.pair_orders.sum()
    degrees = (
        weights.groupby(label_a).sum().add(weights.groupby(label_b).sum(), fill_value=0)
        / 2
    )
    assert weights[label_a == label_b].sum() - (degrees**2).sum() >= 0.45

    keys = {
        "node": [*edges.product_a, *edges.product_b],
        "option": [*label_b, *label_a],
    }
    links = (
        pd.DataFrame(keys | {"share": [*weights / 2] * 2})
        .groupby(list(keys))
        .share.sum()
    )
    for node, candidates in links.groupby("node"):
        current, strength = community[node], candidates.sum()
        baseline = candidates.get((node, current), 0) - strength * (
            degrees[current] - strength
        )
        gains = [
            w - strength * degrees[dst]
            for (_, dst), w in candidates.items()
            if dst != current
        ]
        assert (
            max(gains, default=baseline) <= baseline + 1e-12
        ), f"moving {node} raises modularity"


def test_product_centrality_matches_exact_pagerank(spark, awkward_dir):
    result = to_pandas(queries.product_centrality(spark, awkward_dir), "product_id")
    weights = pd.DataFrame(0, index=result.index, columns=result.index)
    for pair in run_reference_sql(awkward_dir, "basket_pairs").itertuples():
        weights.loc[pair.product_a, pair.product_b] = pair.pair_orders
    weights += weights.T
    assert list(result.neighbours) == list((weights > 0).sum())
    assert list(result.edge_weight) == list(weights.sum())
    coefficients = np.eye(len(result)) - 0.85 * weights / weights.sum()
    expected = np.linalg.solve(coefficients, np.full(len(result), 0.15 / len(result)))
    assert list(result.centrality) == pytest.approx(expected, rel=1e-7)
