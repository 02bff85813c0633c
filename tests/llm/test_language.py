"""Test language span detection on synthetic languages and accuracy on held-out sample documents."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest

from tests.llm.samples import SYLLABLES, documents, sort_rows, prose, table
from tillhouse.llm import queries
from tillhouse.llm.language import fit_languages, label_languages, viterbi


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (prose(rng, 100, lang), lang) for lang in ["aa", *SYLLABLES] for _ in range(20)
    ]
    rows += [(None, "aa"), ("12 34", "digits"), ("unlabelled", None)]
    return fit_languages(table(spark, rows, "text string, lang string"))


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    lengths = rng.integers(0, 7, 60)
    scores = rng.integers(-5, 1, (3, lengths.sum())).astype(np.float32)
    scores[0, ::5] = -np.inf
    offsets = np.cumsum(lengths)[:-1]

    def score_path(emissions, path) -> float:
        return emissions[list(path), range(len(path))].sum() - 3 * np.count_nonzero(
            np.diff(path)
        )

    for emissions, path in zip(
        np.split(scores, offsets, 1), np.split(viterbi(scores, lengths, 3), offsets)
    ):
        all_paths = itertools.product(range(3), repeat=len(path))
        assert score_path(emissions, path) == max(
            score_path(emissions, candidate) for candidate in all_paths
        )


def test_splits_mixed_text_at_language_boundaries(spark, model):
    rng = random.Random(1)
    langs = ["bb", "aa", "dd", "cc"]
    segments = [prose(rng, size, lang) for size, lang in zip((60, 15, 1, 15), langs)]
    text = " 😀 ".join(segments)
    (row,) = sort_rows(label_languages(documents(spark, [text]), model))
    actual = [
        (span["lang"], text[span["start"] : span["end"]] + ".") for span in row["spans"]
    ]
    assert actual == list(zip(langs, segments))
    expected_score = sum(map(str.isalpha, segments[0])) / sum(map(str.isalpha, text))
    assert (row["lang_pred"], row["score"]) == ("bb", pytest.approx(expected_score))


def test_switch_penalty_keeps_loanword_in_surrounding_span(spark, model):
    docs = documents(spark, ["kalo minu tase schverung ripo kami nulo"])

    def predict_span_languages(penalty: float) -> list[str]:
        return [
            span.lang for span in label_languages(docs, model, penalty).first().spans
        ]

    assert (predict_span_languages(12.0), predict_span_languages(0.5)) == (
        ["aa"],
        ["aa", "bb", "aa"],
    )


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ("aa", "bb", "cc", "dd")
    texts = [
        None,
        "",
        "12 — 3 ²!",
        "漢字 漢字",
        "ДАНЕ",
        "ДАНЕ",
        "kalo " * 50_000 + "schung " * 50_000,
    ]
    rows = [
        (doc_id, text, "mine") for doc_id, text in zip((0, 1, 2, 3, 4, 4, None), texts)
    ]
    docs = table(spark, rows, "doc_id long, text string, score string")
    actual = [
        (row["lang_pred"], row["score"])
        for row in sort_rows(label_languages(docs, model))
    ]
    assert actual == [*[("und", 0)] * 3, ("aa", 0), ("dd", 1), ("dd", 1), ("bb", 0.6)]
    assert label_languages(docs.limit(0), model).collect() == []


def test_ties_resolve_to_first_language_and_untrained_model_predicts_und(spark):
    tied_docs = table(
        spark, [("same words", "y"), ("same words", "x")], "text string, lang string"
    )
    assert label_languages(tied_docs, fit_languages(tied_docs)).first().lang_pred == "x"
    assert (
        label_languages(tied_docs, fit_languages(tied_docs.limit(0))).first().lang_pred
        == "und"
    )
    with pytest.raises(ValueError, match="more than 1"):
        fit_languages(tied_docs, max_languages=1)


def test_accuracy_on_held_out_sample_documents(spark, medium_dir):
    result = queries.document_languages(spark, medium_dir).drop("spans").toPandas()
    result = result.merge(pd.read_parquet(f"{medium_dir}/documents.parquet")).query(
        "held_out"
    )
    assert len(result) > 200 and (result.lang == result.lang_pred).mean() >= 0.99
