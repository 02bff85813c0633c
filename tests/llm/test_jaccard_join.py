"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_matches_reference_sql
from tests.llm.samples import documents, apply_random_edits, sort_rows, table, words
from tests.plans import count_shuffled_rows
from tillhouse.llm import queries
from tillhouse.llm.jaccard_join import drop_near_duplicates, find_similarity_components
from tillhouse.llm.shingles import build_shingle_sets
from tillhouse.llm.signatures import min_shared_signatures, build_prefix_signatures
from tillhouse.llm.verification import SimilarityVerifier


def build_shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    count = max(len(tokens) - width + 1, bool(tokens))
    return {tuple(tokens[start : start + width]) for start in range(count)}


def compute_brute_force_components(
    texts: list[str | None], width: int, percent: int
) -> list[dict]:
    shingle_sets = [build_shingles(text, width) for text in texts]
    rows = [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": doc_id,
            "n_links": 0,
        }
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    for (row_a, set_a), (row_b, set_b) in itertools.combinations(
        zip(rows, shingle_sets), 2
    ):
        if set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b):
            row_a["n_links"], row_b["n_links"] = (
                row_a["n_links"] + 1,
                row_b["n_links"] + 1,
            )
            min_id, max_id = sorted((row_a["component_id"], row_b["component_id"]))
            for row in rows:
                row["component_id"] = (
                    min_id if row["component_id"] == max_id else row["component_id"]
                )
    return rows


def generate_near_duplicate_corpus(seed: int) -> list[str | None]:
    """Generate a corpus of deduplication edge cases.

    Includes duplicates, clusters near the similarity threshold, a long chain of overlapping
    documents, shared boilerplate and very short texts.
    """
    rng = random.Random(seed)
    vocab = words(rng, 500)
    boilerplate = words(rng, 60)
    texts = [boilerplate + words(rng, rng.randrange(25)) for _ in range(40)]
    for length, n_copies in ((12, 10), (60, 30), (150, 60), (700, 4)):
        base, max_edits = words(rng, length), length // 25 + 1
        texts += [
            apply_random_edits(rng, base, rng.randint(0, max_edits), vocab)
            for _ in range(n_copies)
        ]
    chain = words(rng, 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 10)]
    texts = [" ".join(text) for text in texts]
    texts += [
        None,
        "",
        " \n",
        "a b",
        "A\tB ",
        "a",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "options"),
    [
        (5, 75, {}),
        (5, 75, {"class_limits": (2, 12), "block_shingles": 3000}),
        (2, 90, {"class_limits": (1,), "block_shingles": 5000}),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, width, percent, options):
    texts = generate_near_duplicate_corpus(len(options) + width)
    components_df = find_similarity_components(
        documents(spark, texts).repartition(5), width, percent, **options
    )
    assert sort_rows(components_df) == compute_brute_force_components(
        texts, width, percent
    )


def test_connects_large_near_duplicate_cluster_without_comparing_all_pairs(
    spark, monkeypatch
):
    def compare_spy(self, blocks_df, pairs_df):
        comparison_counts.append(
            (blocks_df.select("block").distinct().count(), pairs_df.count())
        )
        return original_compare(self, blocks_df, pairs_df)

    original_compare = SimilarityVerifier._compare
    comparison_counts = []
    monkeypatch.setattr(SimilarityVerifier, "_compare", compare_spy)
    rng = random.Random(0)
    base, vocab = words(rng, 120), words(rng, 500)
    variants = [apply_random_edits(rng, base, 1, vocab) for _ in range(800)]
    # Add outliers that match few or none of the near duplicates.
    variants += [
        apply_random_edits(rng, rng.choice(variants), 4, vocab) for _ in range(20)
    ]
    texts = [*map(" ".join, variants), *generate_near_duplicate_corpus(0)]
    components_df = find_similarity_components(
        documents(spark, texts), block_shingles=4096, count_links=False
    )
    expected = [
        row["component_id"] for row in compute_brute_force_components(texts, 5, 75)
    ]
    assert [row["component_id"] for row in sort_rows(components_df)] == expected
    assert len(comparison_counts) == 2 and all(
        n_blocks > 64 and n_pairs < 8 * n_blocks
        for n_blocks, n_pairs in comparison_counts
    )


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
def test_similar_sets_always_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for _ in range(400):
        overlap = int(rng.integers(1, rng.choice([12, 300])))
        union_size = overlap * 100 // percent
        split = int(rng.integers(overlap, union_size + 1))
        tokens = rng.integers(-(2**63), 2**63, union_size)
        frequencies = rng.integers(2, rng.choice([4, 9, 40]), union_size) + rng.choice(
            [0, 9]
        )
        # Worst case for prefix filtering: the tokens that differ between the sets are the rarest.
        frequencies = np.sort(frequencies)[::-1] if rng.random() < 0.5 else frequencies
        signatures = []
        for members in (np.arange(split), np.r_[:overlap, split:union_size]):
            order = members[np.lexsort((tokens[members], frequencies[members]))]
            signatures.append(
                build_prefix_signatures(
                    tokens[order], frequencies[order], len(order), percent, (3, 8)
                )
            )
        assert len(np.intersect1d(*signatures))


def test_single_shared_frequent_token_produces_no_candidate_pair():
    def build_signatures(start_token: int, frequency: int) -> np.ndarray:
        tokens = np.r_[0, start_token : start_token + 99]
        return build_prefix_signatures(
            tokens, np.full(100, frequency), 100, 75, (16, 1024)
        )

    assert len(np.intersect1d(build_signatures(100, 2), build_signatures(500, 2))) == 1
    assert (
        len(np.intersect1d(build_signatures(100, 99), build_signatures(500, 99))) == 0
    )


def test_shingle_set_sizes_match_reference():
    texts = [text or "" for text in generate_near_duplicate_corpus(1)]
    sizes, _ = build_shingle_sets(pa.array(texts), 5)
    assert sizes.tolist() == [len(build_shingles(text)) for text in texts]


def test_handles_edge_case_rows_and_inclusive_threshold(spark):
    long_text = " ".join(map(str, range(60_000)))
    rows = [
        *[(1, "a b c d e f g", "three of four")] * 2,
        (-(2**63), "a b c d e f g h", "all four"),
        (2, "a b c d e f g x y", "three of five"),
        (3, "only one id", "lesser text"),
        (3, "with two texts", "greater text"),
        *[(None, "a b c d e f g", "no id")] * 2,
        (4, None, None),
        (5, None, None),
        (6, long_text, "long"),
        (2**63 - 1, f"{long_text} more", "longer"),
    ]
    docs = table(
        spark, rows, "doc_id long, text string, component_id string"
    ).repartition(3)
    assert [
        tuple(row.values()) for row in sort_rows(find_similarity_components(docs))
    ] == [
        (-(2**63), 4, -(2**63), 1),
        (1, 3, -(2**63), 1),
        (2, 5, 2, 0),
        (3, 1, 3, 0),
        (4, 0, 4, 0),
        (5, 0, 5, 0),
        (6, 59_996, 6, 1),
        (2**63 - 1, 59_997, 6, 1),
    ]
    actual = [row["component_id"] for row in sort_rows(drop_near_duplicates(docs))]
    assert actual == [
        "all four",
        "three of five",
        "greater text",
        None,
        None,
        "long",
        *["no id"] * 2,
    ]


def test_empty_input_returns_no_components(spark):
    assert find_similarity_components(documents(spark, [])).collect() == []


def test_sample_documents_match_reference_sql(spark, medium_dir):
    result = queries.near_duplicate_classes(spark, medium_dir).toArrow()
    assert_matches_reference_sql(result, medium_dir, "near_duplicate_classes")


def test_common_phrase_adds_no_cross_block_comparisons_and_unique_texts_skip_shuffle(
    spark, monkeypatch
):
    def compare_spy(self, blocks_df, pairs_df):
        cross_block_counts.append(pairs_df.filter("block != other").count())
        return original_compare(self, blocks_df, pairs_df)

    original_compare = SimilarityVerifier._compare
    cross_block_counts = []
    monkeypatch.setattr(SimilarityVerifier, "_compare", compare_spy)
    rng = random.Random(0)
    phrases = [words(rng, 12) for _ in range(7)]
    texts = []
    for prefix, suffix in itertools.pairwise(phrases):
        base = words(rng, 1000)
        texts += [prefix + base + suffix, base, base[1:]]
    texts += [words(rng, 20) for _ in range(200)]
    deduped_df = drop_near_duplicates(documents(spark, list(map(" ".join, texts))))
    assert [row["doc_id"] for row in sort_rows(deduped_df)] == [
        *range(0, 18, 3),
        *range(18, 218),
    ]
    assert cross_block_counts == [0]
    assert (
        count_shuffled_rows(deduped_df, "valueWithExtremumOrdering")
        + count_shuffled_rows(deduped_df, "row")
        <= 18
    )


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
def test_similar_sets_meet_min_shared_signatures(spark, percent):
    min_shared_by_size = dict(
        spark.range(2000).select("id", min_shared_signatures("id", percent)).collect()
    )
    rng = np.random.default_rng(percent)
    for _ in range(400):
        overlap = int(rng.integers(1, rng.choice([40, 1000])))
        union_size = overlap * 100 // percent
        split = int(
            rng.choice([overlap, union_size, rng.integers(overlap, union_size + 1)])
        )
        tokens = rng.integers(-(2**63), 2**63, union_size)
        frequencies = rng.integers(2, rng.choice([4, 9, 40]), union_size) + rng.choice(
            [0, 9]
        )
        frequencies = np.sort(frequencies)[::-1]
        signatures, sizes = [], []
        for members in (np.arange(split), np.r_[:overlap, split:union_size]):
            order = members[np.lexsort((tokens[members], frequencies[members]))]
            sizes.append(len(order))
            signatures.append(
                build_prefix_signatures(
                    tokens[order], frequencies[order], len(order), percent, (3, 8)
                )
            )
        assert len(np.intersect1d(*signatures)) >= min_shared_by_size[max(sizes)]
