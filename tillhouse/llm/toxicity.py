"""Toxicity severity scoring with cumulative-link ordinal regression.

A linear model over hashed word and stem features gives each text a latent score, and ordered
thresholds map that score to a grade: P(grade > k) = sigmoid(score - threshold[k]). The weights are
sparse and non-negative, so benign words cannot offset abusive ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, sqrt, xxhash64

from tillhouse.llm.batches import (
    add_batch_columns,
    frugal,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
    sanitize_text,
)
from tillhouse.llm.training import sample_by_hash, sigmoid
from tillhouse.llm.words import ALPHANUMERIC, Words, normalize_texts
from tillhouse.sources.scratch import materialize

FEATURE_BITS = 22
# Word prefixes of these byte lengths are also features, so the model handles unseen inflections.
STEM_BYTES = (4, 5, 6)
# Reference length for normalizing term counts. Counts are scaled by the square root of the smoothed
# length ratio: raw counts would inflate scores for long texts, and frequencies for very short ones.
PASSAGE_WORDS = 150
MARGIN_WORDS = 30
WORKING_SET_GROWTH = 64
MAX_STEPS = 2000
TOLERANCE = 1e-4


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: sorted grades, their thresholds, and the features with non-zero weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "toxic",
    text_col: str = "text",
    max_examples: int = 40_000,
    max_features: int = 2048,
    l1_penalty: float = 0.5,
) -> SeverityModel:
    """Fit on up to ``max_examples`` documents that have an integer ``grade_col`` in ``labels``.

    Examples are sampled by a hash of ``doc_id``. Features are ranked in Spark by correlation with
    the grade, and only the counts of the top ``max_features`` are collected to the driver for
    training. ``l1_penalty`` sets the regularization strength.

    Labels with a null id or grade are ignored. Examples are deduplicated by id and by text, keeping
    the highest grade. With no examples the model always predicts grade 0, and with a single
    distinct grade it always predicts that grade.
    """
    doc_grades = labels.select(
        "doc_id", col(grade_col).cast("int").alias("grade")
    ).dropna()
    doc_grades = doc_grades.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    sampled_labels = broadcast(sample_by_hash(doc_grades, max_examples, "doc_id"))
    examples = docs.select("doc_id", sanitize_text(text_col).alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = materialize(examples.groupBy("text").agg(F.max("grade").alias("grade")))
    features = _select_top_features(examples, max_features)

    def vectorize(batches: Iterator[pa.Array]):
        column_index = _build_column_index(features)
        for words in map(_tokenize, batches):
            rows, columns, values = next(
                _build_feature_matrices(words, column_index, words.counts)
            )
            lengths = np.bincount(rows, minlength=len(words.counts))
            yield build_list_array(lengths, columns), build_list_array(lengths, values)

    vectorized = add_batch_columns(
        examples, col("text"), "present array<int>, value array<float>", vectorize
    )
    table = vectorized.select(
        xxhash64("text").alias("place"), "grade", "present", "value"
    ).toArrow()
    table = table.sort_by("place")
    if not table.num_rows:
        return SeverityModel(np.zeros(1, np.int32), np.zeros(0), features, np.zeros(0))
    grades, levels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    weights, thresholds = fit_cumulative_link(
        pc.list_parent_indices(table["present"]).to_numpy(),
        pc.list_flatten(table["present"]).to_numpy().astype(np.int64),
        pc.list_flatten(table["value"]).to_numpy().astype(np.float64),
        levels,
        len(features),
        l1_penalty,
    )
    return SeverityModel(
        grades, thresholds, features[weights > 0], weights[weights > 0]
    )


def grade_severity(
    docs: DataFrame, model: SeverityModel, text_col: str = "text"
) -> DataFrame:
    """Add the median ``grade``, ``expected_severity`` and ``grade_probabilities`` columns.

    Texts are never truncated and are graded no lower than their highest-scoring passage, so padding
    cannot hide abuse. Ties for the median resolve to the lower grade. Null or empty text is graded
    like a text with no matching features. Duplicate rows are preserved, and empty input gives empty
    output. Existing columns pass through, except that those with the same name as an output column
    are overwritten.
    """

    def predict(batches: Iterator[pa.Array]):
        column_index = _build_column_index(model.features)
        for texts in batches:
            logits = (
                _compute_latent_scores(_tokenize(texts), column_index, model.weights)[
                    :, None
                ]
                - model.thresholds
            )
            probabilities = -np.diff(sigmoid(logits), axis=1, prepend=1.0, append=0.0)
            yield (
                model.grades[(logits > 0).sum(axis=1)],
                (probabilities * model.grades).sum(axis=1),
                build_list_array(
                    np.full(len(texts), len(model.grades)), probabilities.ravel()
                ),
            )

    output_schema = (
        "grade int, expected_severity double, grade_probabilities array<double>"
    )
    return add_batch_columns(docs, sanitize_text(text_col), output_schema, predict)


def fit_cumulative_link(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    levels: np.ndarray,
    num_features: int,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and ordered thresholds by L1-penalized maximum likelihood.

    The first three arguments form a sparse COO matrix with ``num_features`` columns. ``levels``
    encodes each row's grade as a contiguous zero-based index. Most weights end up at zero, so only
    a working set is optimized, and it grows until no other weight would reduce the loss.
    """
    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    params = np.concatenate(
        [np.zeros(num_features), np.log(cumulative_probs / (1 - cumulative_probs))]
    )
    objective = _Objective(rows, columns, values, levels, num_features, l1_penalty)
    working_set = np.zeros(num_features, bool)
    while True:
        neg_gradient = np.where(working_set, 0, -objective.at(params)[1][:num_features])
        candidates = np.argsort(-neg_gradient, kind="stable")[:WORKING_SET_GROWTH]
        if not (neg_gradient > 0).any():
            return params[:num_features], params[num_features:]
        working_set[candidates[neg_gradient[candidates] > 0]] = True
        mask = working_set[columns]
        subproblem = replace(
            objective, rows=rows[mask], columns=columns[mask], values=values[mask]
        )
        params = subproblem.minimum_from(params)


@dataclass(frozen=True)
class _Objective:
    """L1-penalized negative log-likelihood over a vector of weights followed by thresholds."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    levels: np.ndarray
    width: int
    sparsity: float

    def at(self, params: np.ndarray) -> tuple[float, np.ndarray | None]:
        """Return the loss and gradient, or ``(inf, None)`` unless thresholds strictly increase."""
        weights, thresholds = np.split(params, [self.width])
        if np.any(np.diff(thresholds) <= 0):
            return np.inf, None
        levels = self.levels
        level_counts = np.bincount(self.levels)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        latent = np.bincount(
            self.rows, weights[self.columns] * self.values, len(levels)
        )
        # P(level) = P(below upper) * P(above lower) * gap_factor avoids catastrophic cancellation.
        losses = np.logaddexp(
            0, [latent - cutpoints[levels + 1], cutpoints[levels] - latent]
        )
        gap_factor = -np.expm1(-np.diff(cutpoints))
        (p_above, p_below), gap_grad = (
            -np.expm1(-losses),
            level_counts * (1 - gap_factor) / gap_factor,
        )
        weight_grad = np.bincount(
            self.columns, (p_above - p_below)[self.rows] * self.values, self.width
        )
        lower_grad = np.bincount(levels, p_below) + gap_grad
        neg_upper_grad = np.bincount(levels, p_above) + gap_grad
        return (
            losses.sum()
            - level_counts @ np.log(gap_factor)
            + self.sparsity * weights.sum(),
            np.concatenate(
                [weight_grad + self.sparsity, lower_grad[1:] - neg_upper_grad[:-1]]
            ),
        )

    def minimum_from(self, params: np.ndarray) -> np.ndarray:
        """Minimize by accelerated projected gradient descent with backtracking line search."""
        level_counts = np.bincount(self.levels)
        squared_norms = np.bincount(self.columns, self.values**2, self.width)
        scale = np.concatenate(
            [squared_norms + 1, level_counts[1:] + level_counts[:-1]]
        )
        lower_bounds = np.where(np.arange(len(params)) < self.width, 0, -np.inf)
        prev_params = params
        prev_loss = np.inf
        step_size = 1.0
        momentum_steps = 0
        for _ in range(MAX_STEPS):
            lookahead = params + momentum_steps / (momentum_steps + 3) * (
                params - prev_params
            )
            loss, gradient = self.at(lookahead)
            if gradient is None:
                momentum_steps = 0
                continue
            while True:
                delta = (
                    np.maximum(lookahead - step_size * gradient / scale, lower_bounds)
                    - lookahead
                )
                new_loss, _ = self.at(lookahead + delta)
                if (
                    new_loss
                    <= loss
                    + gradient @ delta
                    + scale @ delta**2 / (2 * step_size)
                    + 1e-9
                ):
                    break
                step_size /= 2
            prev_params, params = params, lookahead + delta
            if np.abs(delta).max() < TOLERANCE:
                break
            prev_loss, step_size, momentum_steps = (
                new_loss,
                1.2 * step_size,
                momentum_steps + 1 if new_loss < prev_loss else 0,
            )
        return params


def _tokenize(texts: pa.Array) -> Words:
    return Words(normalize_texts(texts), ALPHANUMERIC)


def _hash_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hashed feature id of every word and stem."""
    stems = [words.stem_hashes(length) for length in STEM_BYTES]
    word_indices = np.concatenate(
        [np.arange(len(words)), *(indices for indices, _ in stems)]
    )
    hashes = np.concatenate([words.hashes(), *(hashes for _, hashes in stems)])
    return word_indices, (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)


def _build_column_index(features: np.ndarray) -> np.ndarray:
    """Map every hashed feature id to its index in ``features``, or -1 if absent."""
    column_index = np.full(1 << FEATURE_BITS, -1, np.int32)
    column_index[features] = np.arange(len(features))
    return column_index


def _build_feature_matrices(
    words: Words, column_index: np.ndarray, *segmentations: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a sparse feature matrix for each segmentation, given as word counts per row.

    Matrices are in COO format (rows, columns, values), and each value is log(1 + scaled count).
    """
    word_indices, features = _hash_features(words)
    feature_columns = column_index[features]
    in_vocab = np.flatnonzero(feature_columns >= 0)
    for lengths in segmentations:
        rows = np.searchsorted(np.cumsum(lengths), word_indices[in_vocab], side="right")
        cells, counts = np.unique(
            rows << FEATURE_BITS | feature_columns[in_vocab], return_counts=True
        )
        rows, columns = np.divmod(cells, 1 << FEATURE_BITS)
        scales = np.sqrt((PASSAGE_WORDS + MARGIN_WORDS) / (lengths + MARGIN_WORDS))
        yield rows, columns, np.log1p(counts * scales[rows])


def _compute_latent_scores(
    words: Words, column_index: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each text's latent score: the maximum of its full-text and passage scores."""
    passage_counts = np.maximum(words.counts // PASSAGE_WORDS, 1)
    text_lengths = words.counts.repeat(passage_counts)
    divisors = passage_counts.repeat(passage_counts)
    segmentations = (
        words.counts,
        (text_lengths + concat_ranges(np.zeros_like(passage_counts), passage_counts))
        // divisors,
    )
    matrices = _build_feature_matrices(words, column_index, *segmentations)
    text_scores, passage_scores = (
        np.bincount(rows, weights[columns] * values, len(lengths))
        for lengths, (rows, columns, values) in zip(segmentations, matrices)
    )
    return np.maximum(
        text_scores,
        np.maximum.reduceat(passage_scores, lengths_to_offsets(passage_counts)[:-1]),
    )


def _select_top_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most overrepresented in texts above the lowest grade, by z-score."""
    grade_counts = dict(examples.groupBy("grade").count().collect()) or {0: 1}
    min_grade = min(grade_counts)
    base_rate = 1 - grade_counts[min_grade] / sum(grade_counts.values())

    @frugal
    def count_docs_per_feature(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros((1 << FEATURE_BITS, 2), np.int32)
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                words = _tokenize(batch["text"][chunk])
                word_indices, features = _hash_features(words)
                cells = np.sort(features << 32 | words.owners()[word_indices])
                cells = cells[np.diff(cells, prepend=-1) > 0]
                is_positive = (batch["grade"][chunk].to_numpy() > min_grade)[
                    cells & 0xFFFFFFFF
                ]
                np.add.at(
                    doc_counts.ravel(), 2 * (cells >> 32) + is_positive, np.int32(1)
                )
        seen = np.flatnonzero(doc_counts[:, 0] | doc_counts[:, 1])
        yield pa.record_batch(
            {
                "feature": seen,
                "plain": doc_counts[seen, 0],
                "raised": doc_counts[seen, 1],
            }
        )

    partial_counts = examples.mapInArrow(
        count_docs_per_feature, "feature long, plain int, raised int"
    )
    doc_frequency = F.sum("plain") + F.sum("raised")
    score = (F.sum("raised") - base_rate * doc_frequency) / sqrt(doc_frequency)
    feature_scores = (
        partial_counts.groupBy("feature")
        .agg(score.alias("excess"))
        .filter("excess > 0")
    )
    top_features = feature_scores.orderBy(desc("excess"), "feature").limit(max_features)
    return np.array([row.feature for row in top_features.collect()], np.int64)
