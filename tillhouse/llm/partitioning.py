"""Learned space partitioning from a sample of vectors (based on Dong et al., 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut. A
small classifier is then trained on the partition labels, so it can assign vectors outside the sample.
"""

from dataclasses import dataclass

import numpy as np

GRAPH_NEIGHBOURS = 10
SMOOTHING_STEPS = 20
SWAP_ROUNDS = 10
EPOCHS = 12
MIN_STEPS = 200
BATCH_ROWS = 512
LEARNING_RATE = 0.03


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps a normalized vector to a partition."""

    weights: np.ndarray
    bias: np.ndarray

    @property
    def width(self) -> int:
        """The vector dimension."""
        return len(self.weights)

    @property
    def partitions(self) -> int:
        """The number of partitions."""
        return len(self.bias)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return logits for how likely each partition is to contain each vector's neighbours."""
        return normalize_vectors(vectors) @ self.weights + self.bias


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit L2 norm, avoiding overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_router(sample: np.ndarray, partitions: int) -> Router:
    """Partition the sample's k-NN graph and fit a classifier to the partition labels."""
    if partitions == 1:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    points = normalize_vectors(sample).astype(np.float32)
    neighbours = build_knn_graph(points, min(GRAPH_NEIGHBOURS, len(points) - 1))
    labels = partition_graph(points, neighbours, partitions)
    return _fit_softmax(
        points, np.column_stack([labels, labels[neighbours]]), partitions
    )


def build_knn_graph(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's top ``k`` neighbours by inner product, excluding itself."""
    neighbours = np.empty((len(points), k), np.int64)
    for start in range(0, len(points), BATCH_ROWS):
        scores = points[start : start + BATCH_ROWS] @ points.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        neighbours[start : start + BATCH_ROWS] = np.argpartition(scores, -k)[:, -k:]
    return neighbours


def partition_graph(
    points: np.ndarray, neighbours: np.ndarray, n_parts: int
) -> np.ndarray:
    """Assign points to partitions by recursive bisection; sizes are equal up to rounding."""
    labels = np.zeros(len(points), np.int64)
    edges = np.stack(
        [np.repeat(np.arange(len(points)), neighbours.shape[1]), neighbours.ravel()]
    )
    pending = [(np.arange(len(points)), np.hstack([edges, edges[::-1]]), n_parts)]
    while pending:
        nodes, edges, n_parts = pending.pop()
        if n_parts > 1:
            is_left = _bisect(
                points[nodes], edges, len(nodes) * (n_parts // 2) // n_parts
            )
            labels[nodes[~is_left]] += n_parts // 2
            for mask, n_subparts in (
                (is_left, n_parts // 2),
                (~is_left, n_parts - n_parts // 2),
            ):
                subgraph_edges = edges[:, mask[edges].all(axis=0)]
                pending.append(
                    (nodes[mask], (np.cumsum(mask) - 1)[subgraph_edges], n_subparts)
                )
    return labels


def _bisect(points: np.ndarray, edges: np.ndarray, size: int) -> np.ndarray:
    """Return a mask that selects ``size`` points with a small edge cut.

    Projections onto the first principal component are averaged over neighbours to approximate the
    graph's Fiedler vector. The cut is then refined by swapping points whose edges mostly cross it.
    """
    source, target = edges
    degree = np.bincount(source, minlength=len(points))
    centred = points - points.mean(axis=0)
    projection = centred @ centred[np.abs(centred).sum(axis=1).argmax()]
    for _ in range(SMOOTHING_STEPS):
        projection = centred @ (projection @ centred)
        projection /= np.abs(projection).max() or 1
    for _ in range(SMOOTHING_STEPS):
        projection = (
            projection + np.bincount(source, projection[target], len(points))
        ) / (degree + 1)
    is_left = np.zeros(len(points), bool)
    is_left[np.argsort(projection, kind="stable")[:size]] = True
    best_mask, best_cut_size = is_left, np.inf
    for _ in range(SWAP_ROUNDS):
        external_degree = np.bincount(
            source, is_left[source] != is_left[target], len(points)
        )
        if external_degree.sum() >= best_cut_size:
            break
        best_mask = is_left.copy()
        best_cut_size = external_degree.sum()
        gain = 2 * external_degree - degree
        order = np.argsort(-gain, kind="stable")
        n_pairs = min(size, len(points) - size)
        left = order[is_left[order]][:n_pairs]
        right = order[~is_left[order]][:n_pairs]
        # Moving neighbours together cancels their gains, so apply only the best half of the swaps.
        n_swaps = (np.count_nonzero(gain[left] + gain[right] > 0) + 1) // 2
        is_left[left[:n_swaps]], is_left[right[:n_swaps]] = False, True
    return best_mask


def _fit_softmax(points: np.ndarray, labels: np.ndarray, n_classes: int) -> Router:
    """Use Adam to minimise cross-entropy against the labels of each point and its neighbours."""
    mean = points.mean(axis=0)
    std = points.std(axis=0).mean() + 1e-6
    inputs = np.column_stack([(points - mean) / std, np.ones(len(points), np.float32)])
    weights, first_moment, second_moment = np.zeros(
        (3, inputs.shape[1], n_classes), np.float32
    )
    rng = np.random.default_rng(0)
    n_steps = max(EPOCHS * len(points) // BATCH_ROWS, MIN_STEPS)
    for step in range(1, n_steps + 1):
        batch = rng.integers(len(points), size=BATCH_ROWS)
        logits = inputs[batch] @ weights
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        for targets in labels[batch].T:
            error[np.arange(BATCH_ROWS), targets] -= 1 / labels.shape[1]
        gradient = inputs[batch].T @ error
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        lr = (
            LEARNING_RATE
            * (1 - step / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        weights -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    coefficients = weights[:-1].astype(np.float64) / std
    return Router(coefficients, weights[-1] - mean @ coefficients)
