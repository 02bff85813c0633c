"""Test the generic operators against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest

from tests.builders import create_df
from tillhouse.operators import constraints, joins, ranking
from tillhouse.operators.communities import modularity_communities
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import find_frequent_pairs, find_frequent_itemsets
from tillhouse.operators.heavy_hitters import find_heavy_hitters
from tillhouse.operators.pagerank import pagerank
from tillhouse.operators.rows import mark_latest
from tillhouse.operators.similarity import find_similar_texts


@pytest.fixture
def draw():
    return random.Random(3)


def create_basket_items_df(spark, baskets):
    rows = [
        (str(basket_id), item)
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    return create_df(spark, rows, "basket item")


def create_bidirectional_edges_df(spark, edges):
    return create_df(
        spark, [*edges, *((b, a, weight) for a, b, weight in edges)], "src dst weight"
    )


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            substitution_cost = prev_costs[column] + (source_char != target_char)
            costs.append(
                min(costs[-1] + 1, prev_costs[column + 1] + 1, substitution_cost)
            )
    return costs[-1]


def test_join_prefilter_keeps_all_matches_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(joins, "SIEVE_ADDRESS_BITS", 8)
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 80)
    filtered_df = joins.sieve(df, keys_df)
    assert keys_df.subtract(filtered_df).isEmpty()
    assert keys_df.count() < filtered_df.count() < keys_df.count() + 2000
    assert joins.selective_semi_join(df, keys_df).count() == keys_df.count()


def test_exactly_one_row_per_key_is_marked_latest(spark, draw):
    rows = [
        (draw.choice(["a", "a", "b", None]), draw.choice([1, 2, None]))
        for _ in range(200)
    ]
    repartitioned_df = create_df(spark, rows, "key at").repartition(7)
    marked_rows = mark_latest(repartitioned_df, ["key"], ["at"], "won").collect()
    assert Counter(row[:2] for row in marked_rows) == Counter(rows)
    assert Counter(row[:2] for row in marked_rows if row.won) == {
        ("a", 2): 1,
        ("b", 2): 1,
        (None, 2): 1,
    }


def test_ranks_and_quantiles_are_exact_across_signs_and_magnitudes(spark, draw):
    rows = [
        (draw.choice("ab"), draw.randint(-9, 9) * 7 ** draw.randrange(9))
        for _ in range(400)
    ]
    rows += [("b", 10**9 + offset) for offset in range(30)]
    values = {group: sorted(v for g, v in rows if g == group) for group in "ab"}
    df = create_df(spark, rows, "group value")

    ranked_rows = ranking.dense_rank(df, "value", "rank", by=["group"]).collect()
    expected = [
        (g, v, 1 + len({other for other in values[g] if other > v})) for g, v in rows
    ]
    assert sorted(ranked_rows) == sorted(expected)
    top_rows = ranking.dense_rank(df, "value", "rank", by=["group"], top=3).collect()
    assert sorted(top_rows) == sorted(row for row in expected if row[2] <= 3)

    percentiles = {"p1": 1, "p50": 50, "p100": 100}
    for group, *actual in ranking.exact_quantiles(
        df, "value", percentiles, ["group"]
    ).collect():
        size = len(values[group])
        assert actual == [
            values[group][math.ceil(size * p / 100) - 1] for p in percentiles.values()
        ]


def test_running_totals_handle_ties_across_range_partitions(spark, draw):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = sorted(
        (draw.choice([5, 5, 5, draw.randrange(9)]), key) for key in range(300)
    )
    totals_df = ranking.add_global_running_totals(
        create_df(session, rows, "value id"), ["value", "id"], ["value"]
    )
    actual = sorted(totals_df.select("position", "id", "running_value").collect())
    expected_totals = accumulate(value for value, _ in rows)
    assert actual == list(zip(range(1, 301), (key for _, key in rows), expected_totals))


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_are_exact_with_large_baskets(spark, draw, min_baskets):
    items = [str(item_id) for item_id in range(260)]
    sizes = [200, 150, 150, 90, 70, 65, 64] + [draw.randint(1, 6) for _ in range(300)]
    baskets = [sorted(draw.sample(items, size)) for size in sizes]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    actual = find_frequent_pairs(
        create_basket_items_df(spark, baskets), min_baskets
    ).collect()
    assert sorted(actual) == sorted(
        (*pair, n) for pair, n in counts.items() if n >= min_baskets
    )


def test_frequent_pairs_avoid_pair_explosion_on_very_large_baskets(spark):
    items = [f"{item_id:05d}" for item_id in range(30_000)]
    pairs = list(zip(items[::2], items[1::2]))
    actual = find_frequent_pairs(
        create_basket_items_df(spark, [items, items, *pairs]), 3
    ).collect()
    assert sorted(actual) == [(*pair, 3) for pair in pairs]


def test_frequent_pairs_with_downweighted_large_baskets(spark, draw, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.cooccurrence.TILE_ITEMS", 6)
    sizes = [40, 38, 30, 25, 20, 12, 9, 8, *(draw.randint(1, 6) for _ in range(60))]
    baskets = [sorted(draw.sample(range(40), size)) for size in sizes]
    totals = Counter()
    for basket in baskets:
        totals.update(dict.fromkeys(combinations(basket, 2), 40 // len(basket)))
    actual = find_frequent_pairs(
        create_basket_items_df(spark, baskets), 10, weight="40 div size"
    ).collect()
    assert sorted(actual) == sorted(
        (*pair, total) for pair, total in totals.items() if total >= 10
    )


def test_finds_frequent_itemsets_of_every_size(spark, draw):
    baskets = [
        sorted(draw.sample("abcdefghijkl", draw.randint(1, 5))) for _ in range(80)
    ]
    baskets += [list("uvwxy")] * 4
    counts = Counter(
        s for b in baskets for size in range(2, 6) for s in combinations(b, size)
    )
    actual = find_frequent_itemsets(create_basket_items_df(spark, baskets), 4).collect()
    assert sorted(actual) == sorted((list(s), n) for s, n in counts.items() if n >= 4)


def test_similar_texts_finds_every_pair_within_two_edits(spark, draw):
    def apply_random_edits(text: str) -> str:
        for _ in range(draw.randint(0, 3)):
            pos = draw.randint(0, len(text))
            text = (
                text[:pos]
                + draw.choice(["", "a", "é", "𝒜"])
                + text[pos + draw.randint(0, 1) :]
            )
        return text

    base_texts = [
        "".join(draw.choices("abé𝒜", k=size))
        for size in (0, 2, 3, 4, 5, 6, 9, 11, 16, 41)
    ]
    texts = sorted(
        {
            (draw.choice("xy"), apply_random_edits(base))
            for base in base_texts
            for _ in range(40)
        }
    )
    actual = find_similar_texts(
        create_df(spark, texts, "block text"), "text", ["block"]
    ).collect()
    expected = [
        (block, a, b, distance)
        for (block, a), (other_block, b) in combinations(texts, 2)
        if block == other_block and (distance := edit_distance(a, b)) <= 2
    ]
    assert (
        sorted((block, *sorted([a, b]), distance) for block, a, b, distance in actual)
        == expected
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark, draw):
    chain = draw.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((399, leaf) for leaf in range(300, 399))]
    edges += [(501, 502), (502, 500), (500, 501), (501, 500), (600, 600)]
    actual = connected_components(create_df(spark, edges, "src dst")).collect()
    nodes_by_root = {0: range(1, 200), 300: range(301, 400), 500: (501, 502)}
    assert sorted(actual) == [
        (node, root) for root, nodes in nodes_by_root.items() for node in nodes
    ]


def test_pagerank_matches_linear_system_solution(spark, draw):
    edges = [
        (a, b, draw.randint(1, 50))
        for a, b in draw.sample([*combinations(range(30), 2)], 60)
    ]
    edges += [(30, leaf, 3) for leaf in range(31, 70)] + [
        (n, n + 1, 4) for n in range(70, 90)
    ]
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    actual = dict(pagerank(create_bidirectional_edges_df(spark, edges)).collect())
    assert [actual[node] for node in nodes] == pytest.approx(expected, rel=1e-7)


def test_recovers_planted_communities_regardless_of_row_order(spark):
    groups = [range(start, start + 8) for start in range(0, 40, 8)]
    edges = [(a, b, 5) for group in groups for a, b in combinations(group, 2)]
    edges += [(0, 8, 1), (9, 16, 1), (17, 24, 1)]
    community_by_node = dict(
        modularity_communities(create_bidirectional_edges_df(spark, edges)).collect()
    )
    members = defaultdict(list)
    for node in sorted(community_by_node):
        members[community_by_node[node]].append(node)
    assert sorted(members.values()) == [list(group) for group in groups]
    reordered_df = create_bidirectional_edges_df(spark, edges[::-1]).repartition(5)
    assert dict(modularity_communities(reordered_df).collect()) == community_by_node


@pytest.mark.parametrize("heavy_first", [True, False])
def test_heavy_hitters_stay_within_error_bounds_when_summaries_overflow(
    spark, draw, heavy_first
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "150")
    rows = [
        (draw.randint(1, 2), draw.choice(["", "a", "a", "b"]), 3) for _ in range(500)
    ]
    rows += [(draw.randint(1, 2), str(draw.randrange(3000)), 1) for _ in range(5000)]
    weighted_df = create_df(
        session, rows if heavy_first else rows[::-1], "group item weight"
    )
    actual = {
        row[:2]: row[2:]
        for row in find_heavy_hitters(weighted_df, 0.05, 0.01).collect()
    }
    exact_weights, totals = Counter(), Counter()
    for group, item, weight in rows:
        exact_weights[group, item] += weight
        totals[group] += weight
    assert {
        key for key, weight in exact_weights.items() if weight >= 0.05 * totals[key[0]]
    } <= set(actual)
    for (group, item), (estimate, total) in actual.items():
        assert total == totals[group]
        assert (
            0.04 * total
            <= estimate
            <= exact_weights[group, item]
            < estimate + 0.01 * total
        )


def test_enforce_constraints_reports_violation_counts(spark):
    df = create_df(
        spark, [("a", "p"), ("a", "q"), (None, None), ("", "p")], "id parent"
    )
    with pytest.raises(constraints.ConstraintViolation) as exc_info:
        constraints.enforce_constraints(
            {
                "key": constraints.find_primary_key_violations(df, ["id"]),
                "required": constraints.find_null_violations(df, "parent"),
                "parent": constraints.find_orphans(
                    df, create_df(spark, [("p",)], "parent"), "parent"
                ),
                "sound": constraints.find_orphans(df, df, "id"),
            }
        )
    assert exc_info.value.violations == {"key": 2, "required": 1, "parent": 1}
