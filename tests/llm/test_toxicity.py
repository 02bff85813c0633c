"""Tests for ordinal regression against known parameters, synthetic grades and held-out labels."""

import random

import numpy as np
import pandas as pd
import pytest

from tests.llm.samples import documents, sort_rows, prose, table, words
from tillhouse.llm.corpus import read_table
from tillhouse.llm.toxicity import (
    SeverityModel,
    fit_cumulative_link,
    fit_severity,
    grade_severity,
)
from tillhouse.llm.training import held_out

LABELS_SCHEMA = "doc_id long, toxic int"
# Fictional insults for testing, keyed by severity grade.
INSULTS = {
    0: [],
    1: ["dweeb", "noodle"],
    2: ["grumpfox", "snarlpig"],
    5: ["blargwort", "zornax"],
}


def generate_text_with_toxicity(rng: random.Random, grade: int) -> str:
    insults = rng.choices(INSULTS[grade], k=2) if grade else []
    return " ".join(words(rng, 30) + insults + words(rng, 10))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    grades = list(INSULTS) * 100
    docs = documents(
        spark, [*(generate_text_with_toxicity(rng, grade) for grade in grades), None]
    )
    labels = table(
        spark,
        [*enumerate(grades), (0, 0), (1, None), (None, 9), (400, 0)],
        LABELS_SCHEMA,
    )
    return fit_severity(docs.union(docs), labels)


def test_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([0.0, 1.0, 3.0, 2.0])
    thresholds = np.array([0.5, 2.0, 4.0])
    features = rng.random((20_000, 4)) < 0.3
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    fitted_params = fit_cumulative_link(
        *np.nonzero(features), np.ones(features.sum()), levels, 4, 1.0
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.12
    )


def test_predicts_grade_and_expected_severity_for_unseen_texts(spark, model):
    rng, grades = random.Random(1), list(INSULTS) * 25
    docs = documents(
        spark, [generate_text_with_toxicity(rng, grade) for grade in grades]
    )
    result = pd.DataFrame(sort_rows(grade_severity(docs, model)))
    probabilities = np.stack(result.grade_probabilities)
    assert (
        model.grades.tolist() == list(INSULTS) and (np.diff(model.thresholds) > 0).all()
    )
    assert (result.grade == grades).mean() >= 0.97
    assert probabilities.min() >= 0 and probabilities.sum(axis=1) == pytest.approx(1)
    assert result.expected_severity.to_numpy() == pytest.approx(
        probabilities @ list(INSULTS)
    )
    assert (result.expected_severity - grades).abs().mean() < 0.3


def test_handles_edge_case_rows(spark, model):
    long_text = prose(random.Random(2), 100_000)
    texts = [
        None,
        "",
        "Zornax, BLARGWORT!",
        "Zornax, BLARGWORT!",
        long_text,
        f"{long_text} zornax blargwort",
    ]
    rows = [
        (doc_id, text, "mine") for doc_id, text in zip((0, 1, 2, 2, 3, None), texts)
    ]
    docs = table(spark, rows, "doc_id long, text string, grade string")
    assert [row["grade"] for row in sort_rows(grade_severity(docs, model))] == [
        0,
        0,
        5,
        5,
        0,
        5,
    ]
    assert grade_severity(docs.limit(0), model).collect() == []


def test_tie_resolves_to_lower_grade(spark):
    tied_model = SeverityModel(
        np.array([0, 1]), np.zeros(1), np.zeros(0, int), np.zeros(0)
    )
    assert grade_severity(documents(spark, ["a"]), tied_model).first()[2:4] == (0, 0.5)


@pytest.mark.parametrize(("labels", "grade"), [([], 0), ([(0, 3), (1, 3)], 3)])
def test_prediction_is_constant_with_fewer_than_two_grades(spark, labels, grade):
    docs = documents(spark, ["one", "two", "three"])
    graded = grade_severity(
        docs, fit_severity(docs, table(spark, labels, LABELS_SCHEMA))
    )
    assert {(row.grade, row.expected_severity) for row in graded.collect()} == {
        (grade, grade)
    }


def test_predicts_held_out_sample_labels(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    fitted_model = fit_severity(docs, labels.where(~held_out()))
    result = grade_severity(
        docs.join(labels.where(held_out()), "doc_id"), fitted_model
    ).toPandas()
    accuracy = (result.grade == result.toxic).groupby(result.toxic).mean()
    assert accuracy[0] >= 0.98 and accuracy[1] >= 0.8
