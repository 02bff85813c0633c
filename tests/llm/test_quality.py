"""Tests for pairwise quality ranking against known strengths and held-out labels."""

import random

import numpy as np
import pandas as pd
import pytest

from tests.llm.samples import documents, sort_rows, prose, table
from tillhouse.llm import quality, queries
from tillhouse.llm.training import sigmoid

LABELS_SCHEMA = "doc_id long, quality int"


def generate_noisy_text(rng: random.Random, noise_rate: float) -> str:
    """Generate synthetic text, corrupting each word with probability ``noise_rate``."""
    tokens = prose(rng, 200).split()
    return " ".join(
        f"{word.upper()}$$" if rng.random() < noise_rate else word for word in tokens
    )


def test_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    flip_mask = rng.random(20_000) > sigmoid(differences @ weights)
    differences[flip_mask] *= -1
    assert quality.fit_pairwise_weights(differences, 1.0) == pytest.approx(
        weights, abs=0.08
    )


def test_ranker_trained_on_preferences_orders_unseen_texts_by_noise_rate(spark):
    rng = random.Random(0)
    noise_rates = [rng.random() for _ in range(300)]
    docs = documents(spark, [generate_noisy_text(rng, rate) for rate in noise_rates])
    pairs = [
        sorted(rng.sample(range(200), 2), key=noise_rates.__getitem__)
        for _ in range(1500)
    ]
    preferences = table(
        spark, [*pairs, (None, 1), (1, 999)], "winner_id long, loser_id long"
    )
    ranked = quality.rank_texts(
        docs, quality.fit_ranker(docs, preferences, max_pairs=1000)
    )
    strengths = pd.Series([row["strength"] for row in sort_rows(ranked)[200:]])
    assert strengths.rank().corr(pd.Series(noise_rates[200:]).rank()) < -0.95


def test_strength_quantiles_cover_all_rows_and_preserve_ties(spark):
    ranked = table(
        spark, [(value,) for value in (-1.0, 0.5, 0.5, 0.5, 2.0)], "strength double"
    )
    quantiles = quality.strength_quantiles(
        ranked, np.array([0, 0.19, 0.2, 0.79, 0.8, 1])
    )
    assert quantiles.tolist() == [-1, -1, 0.5, 0.5, 2, 2]


def test_rejects_lowest_ranked_fraction(spark):
    rng = random.Random(1)
    docs = documents(
        spark, [generate_noisy_text(rng, doc_id / 200) for doc_id in range(200)]
    )
    labels = table(
        spark,
        [(doc_id, int(doc_id < 100)) for doc_id in range(0, 200, 2)],
        LABELS_SCHEMA,
    )
    result = pd.DataFrame(
        sort_rows(quality.classify_quality(docs, labels, reject_share=0.4))
    )
    assert 77 <= (~result.keep).sum() <= 80 and result.keep[:90].all()
    assert (result.keep == (result.score >= 0.7)).all()


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    texts = [generate_noisy_text(rng, doc_id % 2) for doc_id in range(20)] + [
        None,
        "",
        prose(rng, 100_000),
    ]
    rows = [(doc_id, text, "mine") for doc_id, text in enumerate(texts)]
    rows += [rows[0], (None, texts[0], None)]
    docs = table(spark, rows, "doc_id long, text string, strength string")
    label_rows = [(doc_id, 1 - doc_id % 2) for doc_id in range(20)] * 2 + [
        (None, 1),
        (20, None),
        (1, 1),
        (99, 0),
    ]
    labels = table(spark, label_rows, LABELS_SCHEMA)
    result = sort_rows(quality.classify_quality(docs, labels))
    scores = [row["score"] for row in result]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert [row["keep"] for row in result[1:21]] == [True, False] * 10
    assert scores[0] == scores[1] == scores[-1] and scores[21] == scores[22]
    assert {
        row.keep for row in quality.classify_quality(docs, labels.limit(0)).collect()
    } == {True}
    assert quality.classify_quality(docs.limit(0), labels).collect() == []


def test_predicts_held_out_sample_labels(spark, medium_dir):
    result = queries.quality_scores(spark, medium_dir).toPandas()
    result = result.merge(pd.read_parquet(f"{medium_dir}/labels.parquet")).query(
        "held_out"
    )
    assert (result.quality == result.predicted).groupby(
        result.quality
    ).mean().min() >= 0.9
