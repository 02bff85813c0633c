"""Approximate nearest neighbour (ANN) search by inner product, using learned partitions.

Each vector is assigned to the partition that a classifier ranks highest. A query probes its
top-ranked partitions and is scored exactly against all their vectors. The number of probes is
calibrated against brute-force search, because unclustered data needs many.

Vectors are dropped if they are null or zero, contain a null or non-finite component, have a null
id, or differ from the most common dimension. Rows are deduplicated by id, keeping the greatest
vector. Only the id and vector columns are read, so other column names cannot collide.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    mode,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillhouse.llm.batches import add_batch_columns, build_list_array, matrix
from tillhouse.llm.partitioning import Router, fit_router
from tillhouse.llm.training import sample_by_hash
from tillhouse.sources.scratch import materialize

MIN_SAMPLE_PER_PARTITION = 32
# A cell pairs a shard of one partition with a block of queries, each with about this many values.
CELL_VALUES = 1 << 19
# Maximum number of scores that a task holds in memory at once.
MAX_SCORE_MATRIX_SIZE = 1 << 21


@dataclass(frozen=True)
class VectorIndex:
    """A router, the indexed rows (``vec_id``, ``vector``, ``part``) and the partition sizes."""

    router: Router
    rows: DataFrame
    sizes: np.ndarray


def build_index(
    vectors_df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    partitions: int = 256,
    sample_size: int = 16_384,
) -> VectorIndex:
    """Learn the partitions from a sample of at most ``sample_size`` rows, and index every row.

    Small tables get fewer partitions than requested, with a minimum of one.
    """
    valid_df = _filter_valid_vectors(vectors_df, key, vector)
    dim = valid_df.agg(mode(size("vector"), True)).first()[0] or 1
    sample_df = sample_by_hash(
        valid_df.filter(size("vector") == dim), sample_size, "vec_id"
    )
    sample = np.unique(matrix(sample_df.toArrow()["vector"], dim), axis=0)
    partitions = max(min(partitions, len(sample) // MIN_SAMPLE_PER_PARTITION), 1)
    router = fit_router(sample, partitions)
    rows = materialize(
        _explode_probes(_route_vectors(_deduplicate_vectors(valid_df, dim), router, 1))
    )
    return VectorIndex(router, rows, _get_partition_sizes(rows, partitions))


def search(
    index: VectorIndex,
    queries_df: DataFrame,
    count: int,
    key: str = "vec_id",
    vector: str = "embedding",
    target_recall: float = 0.95,
    calibration_size: int = 256,
) -> DataFrame:
    """Return the top ``count`` matches per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the double-precision inner product of the original vectors. Ties go to the smaller
    id, and the row with the query's own id is excluded. The number of probes is calibrated to reach
    ``target_recall`` on a sample of ``calibration_size`` queries. More partitions are probed if
    those hold too few rows, so only an index of at most ``count`` rows returns fewer matches. The
    result is empty if there are no queries or no indexed rows.
    """
    valid_df = materialize(
        _deduplicate_vectors(
            _filter_valid_vectors(queries_df, key, vector), index.router.width
        )
    )
    calibration_df = sample_by_hash(valid_df, calibration_size, "vec_id")
    recalls = recall_by_probes(index, calibration_df, count, vector="vector")
    n_probes = int(np.searchsorted(recalls, target_recall)) + 1
    probes_df = _explode_probes(
        materialize(
            _route_vectors(valid_df, index.router, n_probes, index.sizes, count + 1)
        )
    )
    neighbours_df = _rerank(
        index.rows, index.sizes, probes_df, index.router.width, count
    )
    return neighbours_df.select("query_id", "rank", "vec_id", "score")


def recall_by_probes(
    index: VectorIndex,
    queries_df: DataFrame,
    count: int,
    key: str = "vec_id",
    vector: str = "embedding",
) -> np.ndarray:
    """Return the recall when each query probes its top 1, 2, 3, ... partitions.

    The ground truth comes from a blockwise brute-force search over all rows.
    """
    router, single_partition = index.router, lit(0)
    valid_df = materialize(
        _deduplicate_vectors(
            _filter_valid_vectors(queries_df, key, vector), router.width
        )
    )
    ground_truth_df = _rerank(
        index.rows.withColumn("part", single_partition),
        index.sizes.sum(keepdims=True),
        valid_df.withColumn("part", single_partition),
        router.width,
        count,
    )
    probes_df = _explode_probes(_route_vectors(valid_df, router, router.partitions))
    probes_df = probes_df.withColumnRenamed("vec_id", "query_id")
    neighbours_df = ground_truth_df.join(index.rows.select("vec_id", "part"), "vec_id")
    hits_df = neighbours_df.join(probes_df, ["query_id", "part"]).selectExpr(
        "probe AS part"
    )
    hits = np.cumsum(_get_partition_sizes(hits_df, router.partitions))
    return hits / hits[-1] if hits[-1] else np.ones(router.partitions)


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    rows = df.select(col(key).cast("long").alias("vec_id"), col(vector).alias("vector"))
    all_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return rows.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(vector, x -> x != 0)"
    )


def _deduplicate_vectors(valid_df: DataFrame, dim: int) -> DataFrame:
    same_dim_df = valid_df.filter(size("vector") == dim)
    return same_dim_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _get_partition_sizes(rows: DataFrame, partitions: int) -> np.ndarray:
    counts = dict(rows.groupBy("part").count().collect())
    return np.array([counts.get(part, 0) for part in range(partitions)], np.int64)


def _route_vectors(
    rows: DataFrame,
    router: Router,
    n_probes: int,
    sizes: np.ndarray | None = None,
    min_rows: int = 0,
) -> DataFrame:
    """Add ``parts``: each vector's top ``n_probes`` partitions, or more to cover ``min_rows``."""

    def route_batches(batches: Iterator[pa.Array]):
        for vectors in batches:
            order = np.argsort(
                -router.logits(matrix(vectors, router.width)), kind="stable"
            )
            probe_counts = np.full(len(order), min(n_probes, router.partitions))
            if min_rows:
                n_below_min = (np.cumsum(sizes[order], axis=1)[:, :-1] < min_rows).sum(
                    axis=1
                )
                probe_counts = np.maximum(probe_counts, n_below_min + 1)
            yield [
                build_list_array(
                    probe_counts,
                    order[np.arange(router.partitions) < probe_counts[:, None]],
                )
            ]

    slice_size = router.width * max(
        MAX_SCORE_MATRIX_SIZE // max(router.partitions, router.width), 1
    )
    return add_batch_columns(
        rows, col("vector"), "parts array<int>", route_batches, slice_size
    )


def _explode_probes(routed_df: DataFrame) -> DataFrame:
    """Return one row per vector and probed ``part``, with its zero-based rank as ``probe``."""
    return routed_df.select(
        "vec_id", "vector", posexplode("parts").alias("probe", "part")
    )


def _rerank(
    rows: DataFrame, sizes: np.ndarray, probes_df: DataFrame, dim: int, count: int
) -> DataFrame:
    """Rank the rows of each query's probed partitions by exact score, in cells of bounded size."""

    def count_splits(row_counts: np.ndarray) -> Column:
        counts = (
            max(math.ceil(n_rows * dim / CELL_VALUES), 1)
            for n_rows in row_counts.tolist()
        )
        return expr(f"array({', '.join(map(str, counts))})[part]")

    def group_by_cell(
        df: DataFrame,
        salt_col: str,
        n_salts: Column,
        replica_col: str,
        n_replicas: Column,
    ):
        df = df.withColumn(salt_col, pmod(xxhash64("vec_id"), n_salts).cast("int"))
        df = df.withColumn(replica_col, explode(sequence(lit(0), n_replicas - 1)))
        return df.select("part", "shard", "block", "vec_id", "vector").groupBy(
            "part", "shard", "block"
        )

    n_shards = count_splits(sizes)
    n_blocks = count_splits(_get_partition_sizes(probes_df, len(sizes)))
    cells = group_by_cell(probes_df, "block", n_blocks, "shard", n_shards).cogroup(
        group_by_cell(rows, "shard", n_shards, "block", n_blocks)
    )
    candidates_df = cells.applyInArrow(
        lambda queries, stored: _search_cell(queries, stored, dim, count),
        "query_id long, vec_id long, score double",
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates_df.withColumn("rank", row_number().over(rank_window)).filter(
        f"rank <= {count}"
    )


def _search_cell(queries: pa.Table, stored: pa.Table, dim: int, count: int) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if queries.num_rows and stored.num_rows:
        stored = stored.sort_by("vec_id")
        vectors = matrix(stored["vector"], dim)
        # Among duplicate vectors only the smallest ids can rank; keep one extra for a self-match.
        _, group_ids = np.unique(
            vectors.view(f"V{8 * dim}").ravel(), return_inverse=True
        )
        eligible = _top_k_per_group(
            group_ids, np.argsort(group_ids, kind="stable"), count + 1
        )
        ids = stored["vec_id"].to_numpy()[eligible]
        vectors = vectors[eligible]
        for batch in queries.combine_chunks().to_batches(
            max(MAX_SCORE_MATRIX_SIZE // len(ids), 1)
        ):
            query_vectors = matrix(batch["vector"], dim)
            results.append(
                _find_nearest_neighbours(
                    batch["vec_id"].to_numpy(), query_vectors, ids, vectors, count
                )
            )
    columns = [np.concatenate(column) for column in zip(*results)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def _find_nearest_neighbours(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select candidates with a matrix product, then rescore them by summing in component order.

    Rounding in the matrix product depends on a vector's position in the matrix, which would break
    ties between equal vectors nondeterministically.
    """
    not_self = query_ids[:, None] != ids
    approx_scores = np.where(not_self, queries @ vectors.T, -np.inf)
    kth = max(len(ids) - count, 0)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    threshold = np.partition(approx_scores, kth)[:, kth] - tolerance
    row, column = np.nonzero(not_self & (approx_scores >= threshold[:, None]))
    scores = np.zeros(len(row))
    for query_component, vector_component in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_component[row] * vector_component[column]
    top_k = _top_k_per_group(row, np.lexsort((ids[column], -scores, row)), count)
    return query_ids[row[top_k]], ids[column[top_k]], scores[top_k]


def _top_k_per_group(groups: np.ndarray, order: np.ndarray, count: int) -> np.ndarray:
    """Return the first ``count`` indices of each group; ``order`` must sort ``groups``."""
    sorted_groups = groups[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups) < count
    ]
