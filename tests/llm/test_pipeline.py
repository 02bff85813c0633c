"""Tests for the corpus pipeline on synthetic documents with one injected defect type per stage."""

import random

import pytest

import corpus_pipeline
from tests.llm.samples import sort_rows, prose, table
from tillhouse.llm import bpe
from tillhouse.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "grade score spans row leaks contaminated component_id n_tokens".split()
)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Create a corpus directory where ``source`` names the stage expected to drop each document."""
    rng = random.Random(0)
    benchmark_text = prose(rng, 30)
    original = prose(rng, 200)
    cases = [(prose(rng, 80, lang), lang, "none") for lang in ["aa", "bb"] * 40]
    cases += [
        (f"{prose(rng, 60)} You zornax blargwort!", "aa", "toxicity") for _ in range(30)
    ]
    cases += [
        (text, None, "language_id") for text in (None, "", "12 + 34", "漢字 漢字 漢字")
    ]
    cases += [(original, "aa", "none"), (prose(rng, 50_000), None, "none")]
    cases += [
        (original + suffix, "aa", "near_duplicates") for suffix in ("", " One more.")
    ]
    cases += [
        (
            f"{prose(rng, 40)} {benchmark_text.upper()} {prose(rng, 40)}",
            "aa",
            "decontamination",
        )
    ]
    cases += [(f"{prose(rng, 40)} {prose(rng, 40, 'bb')}", "aa", "none")]
    rows = [(doc_id, *case, None) for doc_id, case in enumerate(cases)]
    rows += [rows[0], (None, prose(rng, 50), None, "none", None)]
    labels = [
        (doc_id, 1, int(case[2] == "toxicity"))
        for doc_id, case in enumerate(cases[:105])
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, df in {
        "documents": table(spark, rows, DOCUMENTS_SCHEMA),
        "labels": table(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": table(spark, [(1, benchmark_text)], "item_id long, text string"),
    }.items():
        df.coalesce(2).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_filter_drops_expected_rows_and_preserves_columns(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs = docs.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        expected = docs.filter(docs.source != name)
        expected = expected.distinct() if name == "near_duplicates" else expected
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.columns == expected.columns and sort_rows(docs) == sort_rows(
            expected
        )
    tokens = corpus_pipeline.tokenize(spark, docs, corpus_dir)
    assert tokens.filter("n_tokens = size(token_ids)").count() == docs.count()


def test_output_tokens_decode_to_clean_documents(spark, corpus_dir):
    decoded = bpe.decode(
        corpus_pipeline.run(spark, corpus_dir), bpe.load_default_vocabulary()
    )
    clean_docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").filter(
        "source = 'none'"
    )
    assert sort_rows(decoded.selectExpr("doc_id", "decoded AS text")) == sort_rows(
        clean_docs.select("doc_id", "text").distinct()
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, corpus_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, table(spark, [], DOCUMENTS_SCHEMA), corpus_dir).collect() == []
