"""Test benchmark contamination detection against a reference edit-distance implementation."""

import random

import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.samples import (
    documents,
    edit_distance,
    apply_random_edits,
    sort_rows,
    table,
)
from tillhouse.llm import decontamination, queries
from tillhouse.llm.decontamination import closest_end, mark_leaks

BENCHMARK_SCHEMA = "item_id long, text string"


def test_bit_vector_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        pattern = rng.choices("abc", k=rng.choice([1, 5, 20, 64, 130]))
        text = rng.choices("abc", k=rng.randrange(100))
        distance, end = closest_end(pattern, text)
        assert distance == edit_distance(pattern, text, anywhere=True)
        assert distance == edit_distance(pattern, text[:end], anywhere=True)


@pytest.mark.parametrize(
    ("words_per_edit", "block_bytes"), [(5, 10**6), (2, 10**6), (12, 300)]
)
def test_detects_exactly_the_items_within_max_edit_distance(
    spark, words_per_edit, block_bytes
):
    rng = random.Random(words_per_edit)
    alphabet = "ña be ci do fu".split()
    items = [rng.choices(alphabet, k=rng.randint(8, 30)) for _ in range(12)]
    texts = [
        rng.choices(alphabet, k=rng.randrange(8))
        + apply_random_edits(rng, rng.choice(items), rng.randrange(8), alphabet)
        + rng.choices(alphabet, k=rng.randrange(8))
        for _ in range(150)
    ]
    benchmark = table(spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA)
    docs = documents(spark, list(map(" ".join, texts)))
    actual = sort_rows(
        mark_leaks(docs, benchmark, words_per_edit, None, block_bytes=block_bytes)
    )
    for row, text in zip(actual, texts, strict=True):
        distances = enumerate(
            edit_distance(item, text, anywhere=True) for item in items
        )
        expected = [
            (item_id, dist)
            for item_id, dist in distances
            if dist <= len(items[item_id]) // words_per_edit
        ]
        assert [(leak["item_id"], leak["edits"]) for leak in row["leaks"]] == expected
        assert row["contaminated"] == bool(expected)
        for leak in row["leaks"]:
            span = row["text"][leak["start"] : leak["end"]].split()
            assert edit_distance(items[leak["item_id"]], span) == leak["edits"]


def test_flags_long_excerpts_at_any_offset_and_ignores_short_ones(spark):
    item = [f"w{i}" for i in range(63)]
    excerpts = [item[start : start + size] for size in (16, 15) for start in range(48)]
    docs = documents(
        spark, [f"So, {' '.join(excerpt)}." for excerpt in [item, *excerpts]]
    )
    actual = sort_rows(
        mark_leaks(docs, table(spark, [(7, " ".join(item))], BENCHMARK_SCHEMA))
    )
    sizes = [
        [(leak["words"], leak["edits"]) for leak in row["leaks"]] for row in actual
    ]
    assert sizes == [[(63, 0)], *[[(20, 4)]] * 48, *[[]] * 48]


def test_verifies_only_matching_item_when_all_items_share_a_prefix(monkeypatch):
    def closest_end_spy(pattern, text):
        verified_patterns.add(tuple(sorted(pattern)))
        return closest_end(pattern, text)

    verified_patterns = set()
    prefix = "which of the following is"
    monkeypatch.setattr(decontamination, "closest_end", closest_end_spy)
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 700)
    suffixes = [[f"w{item}x{word}" for word in range(15)] for item in range(500)]
    items = {
        "item_id": range(500),
        "text": [" ".join([prefix, *words]) for words in suffixes],
    }
    # Edit one word in each remaining segment so that only the shared prefix matches exactly.
    edited_suffix = [
        "other" if i % 4 == 1 else word for i, word in enumerate(suffixes[7])
    ]
    texts = [f"{prefix} it? " * 50, " ".join([prefix, *edited_suffix]), prefix]
    search = decontamination._make_searcher(
        pa.table(items), words_per_edit=5, excerpt_words=None
    )
    [[leaks]] = search([pa.array(texts)])
    actual = [
        [(leak["item_id"], leak["edits"]) for leak in row] for row in leaks.to_pylist()
    ]
    assert actual == [[], [(7, 4)], []] and len(verified_patterns) == 1


def test_handles_edge_case_rows(spark):
    # Synthetic benchmark question.
    item = "Which of these five birds can't fly?"
    reformatted = "WHICH of\nthese — five birds can’t fly"
    items = [(1, item), (1, item), (2, None), (3, ""), (4, "birds"), (5, "?" * 30)]
    benchmark = table(
        spark, [*items, (None, "an item that has no id at all")], BENCHMARK_SCHEMA
    )
    texts = [
        None,
        "",
        f"{reformatted} {item}",
        f"{reformatted} {item}",
        "Which of these",
    ]
    texts += [
        "five birds can't fly",
        "an item that has no id at all",
        "x " * 500_000 + item,
    ]
    rows = [
        (doc_id, text, 7) for doc_id, text in zip((0, 1, 2, 2, 3, 4, 5, None), texts)
    ]
    docs = table(spark, rows, "doc_id long, text string, leaks int").coalesce(1)
    actual = sort_rows(mark_leaks(docs, benchmark))
    assert [[tuple(leak.values()) for leak in row["leaks"]] for row in actual] == [
        *[[]] * 2,
        *[[(1, 8, 0, 0, len(reformatted))]] * 2,
        *[[]] * 2,
        [(None, 8, 0, 0, 29)],
        [(1, 8, 0, 1_000_000, 1_000_000 + len(item) - 1)],
    ]
    assert mark_leaks(docs, benchmark.limit(0)).where(
        "NOT contaminated"
    ).count() == len(rows)
    assert mark_leaks(docs.limit(0), benchmark).collect() == []


def test_flags_sample_documents_containing_benchmark_items(spark, medium_dir):
    docs, items = (
        pd.read_parquet(f"{medium_dir}/{n}.parquet") for n in ("documents", "benchmark")
    )
    exact_match_ids = set(
        docs.doc_id[[any(item in text for item in items.text) for text in docs.text]]
    )
    flagged_df = queries.benchmark_leaks(spark, medium_dir).where("contaminated")
    flagged_ids = {row.doc_id for row in flagged_df.collect()}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(exact_match_ids)
    )
