"""Text quality scoring with a Bradley-Terry model.

A text's strength is a weighted sum of its features, and it is preferred to another text with
probability sigmoid(difference in strength). The weights are learned from preference pairs by
logistic loss on feature differences. Strengths are defined only up to an additive constant, so the
filtering threshold is a quantile of the whole corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, exp, floor

from tillhouse.llm.batches import (
    add_batch_columns,
    build_list_array,
    matrix,
    sanitize_text,
)
from tillhouse.llm.training import sample_by_hash, sigmoid
from tillhouse.llm.words import ALPHABETIC, NON_BLANK, Words, hash_ngrams
from tillhouse.sources.scratch import materialize

# The fraction of a text's bytes in each of these classes is a feature.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"aeiouAEIOU",
    b"0123456789",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b" \t",
    b"\n",
    bytes(range(128, 256)),
)
# The fraction of duplicate word n-grams of each of these lengths is a feature.
RUN_LENGTHS = (1, 3)
FEATURES = len(BYTE_CLASSES) + len(RUN_LENGTHS) + 9
# Knots of each feature's piecewise linear function, in standard deviations from its mean.
KNOTS = np.array([-3.0, -2.0, -1.0, 0.0, 1.0, 2.0])
# Histogram bins per unit of strength. Quantiles are exact for strengths rounded down to a bin edge.
STEPS_PER_UNIT = 100
_IS_LETTER = np.frombuffer(ALPHABETIC, bool)


@dataclass(frozen=True)
class Ranker:
    """Feature means and standard deviations, with a weight per piecewise linear segment."""

    means: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray

    def basis(self, features: np.ndarray) -> np.ndarray:
        """Expand each feature into a piecewise linear basis, with a value in [0, 1] per segment."""
        z_scores = (features - self.means) / self.spreads
        return np.clip(z_scores[:, :, None] - KNOTS, 0, 1).reshape(
            -1, FEATURES * len(KNOTS)
        )


def build_preference_pairs(
    labels_df: DataFrame,
    label_col: str = "quality",
    max_per_class: int = 10_000,
    n_rounds: int = 4,
) -> DataFrame:
    """Build ``(winner_id, loser_id)`` pairs that prefer documents labelled 1 to those labelled 0.

    At most ``max_per_class`` documents per label are sampled by a hash of ``doc_id``. Each round
    pairs every document of the larger class with one from the shuffled smaller class. Null ids and
    labels are ignored, and an id with both labels counts as 0.
    """
    valid_df = _get_valid_labels(labels_df, label_col)
    winners, losers = (
        sample_by_hash(valid_df.where(col("label") == value), max_per_class, "doc_id")
        .toArrow()["doc_id"]
        .to_numpy()
        for value in (1, 0)
    )
    n_pairs = max(len(winners), len(losers)) if len(winners) and len(losers) else 0
    rng = np.random.default_rng(0)
    pairs = {
        name: np.concatenate(
            [np.resize(rng.permuted(ids), n_pairs) for _ in range(n_rounds)]
        )
        for name, ids in (("winner_id", winners), ("loser_id", losers))
    }
    return labels_df.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    docs_df: DataFrame,
    preferences_df: DataFrame,
    text_col: str = "text",
    max_pairs: int = 40_000,
    l2_penalty: float = 1.0,
) -> Ranker:
    """Fit a ranker on up to ``max_pairs`` distinct ``(winner_id, loser_id)`` pairs, sampled by hash.

    Only the features of the documents in those pairs are collected to the driver. Pairs with a null
    or unknown id are ignored; if none remain, all texts get the same strength.
    """
    pairs = preferences_df.select("winner_id", "loser_id").dropna().distinct()
    pairs = sample_by_hash(pairs, max_pairs, *pairs.columns).toArrow()
    ids = pa.table({"doc_id": np.union1d(pairs["winner_id"], pairs["loser_id"])})
    train_df = docs_df.select("doc_id", sanitize_text(text_col).alias("text")).join(
        broadcast(docs_df.sparkSession.createDataFrame(ids)), "doc_id"
    )

    def featurize(batches: Iterator[pa.Array]):
        for texts in batches:
            yield [
                build_list_array(
                    np.full(len(texts), FEATURES), extract_text_features(texts).ravel()
                )
            ]

    features_df = add_batch_columns(
        train_df, col("text"), "features array<double>", featurize
    )
    table = (
        features_df.groupBy("doc_id").agg(F.max("features").alias("features")).toArrow()
    )
    table = table.sort_by("doc_id")
    doc_index = pd.Index(table["doc_id"].to_numpy())
    pair_indices = np.stack(
        [doc_index.get_indexer(column.to_numpy()) for column in pairs.columns]
    )
    winners, losers = pair_indices[:, (pair_indices >= 0).all(axis=0)]
    zero_weights = np.zeros(FEATURES * len(KNOTS))
    if not len(winners):
        return Ranker(np.zeros(FEATURES), np.ones(FEATURES), zero_weights)
    features = matrix(table["features"], FEATURES)
    ranker = Ranker(features.mean(axis=0), features.std(axis=0) + 1e-6, zero_weights)
    basis = ranker.basis(features)
    return replace(
        ranker, weights=fit_pairwise_weights(basis[winners] - basis[losers], l2_penalty)
    )


def fit_pairwise_weights(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Fit L2-regularised logistic regression weights on winner-minus-loser feature differences."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ weights)).sum()
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(differences.shape[1])
    while True:
        error_prob = sigmoid(-(differences @ weights))
        hessian = (differences.T * (error_prob * (1 - error_prob))) @ differences
        hessian += l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, differences.T @ error_prob - l2_penalty * weights
        )
        while loss(weights + step) >= loss(weights) and np.abs(step).max() >= 1e-6:
            step /= 2
        if np.abs(step).max() < 1e-6:
            return weights
        weights += step


def rank_texts(docs_df: DataFrame, ranker: Ranker, text_col: str = "text") -> DataFrame:
    """Add a ``strength`` column, computed over the full text and always finite.

    Null text is treated as empty. Identical texts get the same strength, duplicate rows are kept,
    and other columns pass through, except that an existing ``strength`` column is replaced.
    """

    def score_batches(batches: Iterator[pa.Array]):
        for texts in batches:
            yield [
                (ranker.basis(extract_text_features(texts)) * ranker.weights).sum(
                    axis=1
                )
            ]

    return add_batch_columns(
        docs_df, sanitize_text(text_col), "strength double", score_batches
    )


def strength_quantiles(ranked_df: DataFrame, fractions: np.ndarray) -> np.ndarray:
    """Return, per fraction, the highest binned strength with at most that fraction of rows below it.

    All rows are counted. The weights bound the strengths, and therefore the size of the histogram.
    """
    bins, counts = _compute_histogram(ranked_df, count("*"))
    if not len(bins):
        return np.zeros(len(fractions))
    n_below = np.cumsum(counts) - counts
    return (
        bins[np.searchsorted(n_below, fractions * counts.sum(), side="right") - 1]
        / STEPS_PER_UNIT
    )


def find_best_threshold(
    ranked_df: DataFrame, labels_df: DataFrame, label_col: str = "quality"
) -> float:
    """Return the strength quantile with the fewest misclassifications, searching in 0.1% steps.

    Ties go to the middle candidate. Without labels, the lowest quantile is returned.
    """
    thresholds = strength_quantiles(ranked_df, np.arange(1000) / 1000)
    labelled_df = ranked_df.select("doc_id", "strength").join(
        _get_valid_labels(labels_df, label_col), "doc_id"
    )
    bins, net_positives = _compute_histogram(labelled_df, F.sum(col("label") * 2 - 1))
    if not len(bins):
        return float(thresholds[0])
    errors = np.append(0, np.cumsum(net_positives))[
        np.searchsorted(bins / STEPS_PER_UNIT, thresholds)
    ]
    best_thresholds = thresholds[errors == errors.min()]
    return float(best_thresholds[len(best_thresholds) // 2])


def classify_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    reject_share: float | None = None,
    min_score: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``strength``, a ``score`` from 0 to 1, and ``keep`` for each input row.

    The lowest-scoring ``reject_share`` of the corpus is rejected; by default, the fraction that
    best matches the labels is used. Texts exactly at the threshold are kept. The score is the
    probability of being preferred to a fixed baseline, chosen so that a text at the threshold
    scores ``min_score``. Unless both classes are present, nothing is learned and all texts tie.
    """
    ranker = fit_ranker(docs_df, build_preference_pairs(labels_df, label_col), text_col)
    ranked_df = materialize(
        rank_texts(docs_df, ranker, text_col).select("doc_id", "strength")
    )
    if reject_share is None:
        threshold = find_best_threshold(ranked_df, labels_df, label_col)
    else:
        threshold = float(strength_quantiles(ranked_df, np.array([reject_share]))[0])
    # The epsilon stops rounding error from pushing a text at the threshold below min_score.
    baseline = threshold - math.log(min_score / (1 - min_score)) - 1e-9
    scored_df = ranked_df.withColumn("score", 1 / (1 + exp(baseline - col("strength"))))
    return scored_df.withColumn("keep", col("score") >= min_score)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: length, character and word statistics, and repetition."""
    words = Words(texts, NON_BLANK)
    text_indices = words.owners()
    hashes = words.hashes()
    lengths = words.ends - words.starts
    text_sizes = np.diff(words.text_starts)
    n_words = np.maximum(words.counts, 1)

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return (
            np.bincount(text_indices[: len(mask)][mask], minlength=len(texts)) / n_words
        )

    membership = np.array(
        [[byte in members for members in BYTE_CLASSES] for byte in range(256)]
    )
    groups, byte_to_group = np.unique(membership, axis=0, return_inverse=True)
    bins = np.repeat(np.arange(len(texts)) * len(groups), text_sizes)
    bins += byte_to_group.take(words.data[: len(bins)])
    histogram = np.bincount(bins, minlength=len(texts) * len(groups)).reshape(
        -1, len(groups)
    )
    salted_hashes = hashes + text_indices.view(np.uint64)
    ratios = [
        *((histogram @ groups).T / text_sizes),
        *(
            word_ratio(_is_duplicate(hash_ngrams(salted_hashes, n)))
            for n in RUN_LENGTHS
        ),
        word_ratio(salted_hashes[1:] == salted_hashes[:-1]),
        word_ratio(lengths <= 3),
        word_ratio(lengths >= 20),
        word_ratio(~_IS_LETTER[words.data[words.starts]]),
        *_compute_line_ratios(texts),
    ]
    mean_length = np.bincount(text_indices, lengths, len(texts)) / n_words
    return np.column_stack(
        [*np.sqrt(ratios), np.log1p(words.counts), np.log1p(mean_length)]
    )


def _compute_line_ratios(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's byte fraction in lines that are duplicate, short or lack end punctuation."""
    split = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(split.flatten())
    text_indices = pc.list_parent_indices(split).to_numpy()
    sizes = pc.binary_length(lines).to_numpy()
    masks = (
        _is_duplicate(
            text_indices << 32 | lines.dictionary_encode().indices.to_numpy()
        ),
        sizes < 30,
        ~pc.match_substring_regex(
            pc.utf8_slice_codeunits(lines, -1), r"[.!?\"。]"
        ).to_numpy(False),
    )
    total = np.maximum(np.bincount(text_indices, sizes, len(texts)), 1)
    return [
        np.bincount(text_indices, sizes * mask, len(texts)) / total for mask in masks
    ]


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    return pd.Series(values).duplicated().to_numpy()


def _get_valid_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    non_null_df = labels_df.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    return (
        non_null_df.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )


def _compute_histogram(
    ranked_df: DataFrame, agg_expr: Column
) -> tuple[np.ndarray, np.ndarray]:
    bin_expr = floor(col("strength") * STEPS_PER_UNIT).alias("step")
    table = (
        ranked_df.groupBy(bin_expr)
        .agg(agg_expr.alias("amount"))
        .toArrow()
        .sort_by("step")
    )
    return table["step"].to_numpy(), table["amount"].to_numpy()
