"""Blockwise Jaccard similarity verification of candidate sets that share a signature.

Sets are packed into bounded-size blocks with their likely matches, and two blocks are compared if
they share enough signatures. Each comparison yields match counts and a spanning forest, so set
pairs are never materialized as rows and large near-duplicate groups are spread across many tasks.

``signed`` has ``set_id``, ``n_shingles``, ``copies``, the shared ``tokens`` and ``signatures``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    nullif,
    size,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import frugal
from tillhouse.llm.signatures import min_shared_signatures
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join

# Minimum weight of a set, in shingles, when sizing blocks.
MIN_SET_WEIGHT = 1 << 9
# Above this many blocks per group, two linear passes are cheaper than comparing all block pairs.
LARGE_GROUP_BLOCKS = 32
# Maximum number of membership matrix cells that a task holds in memory.
MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityVerifier:
    """Finds links between similar sets in ``signed``; ``keep`` stores intermediate results."""

    signed: DataFrame
    percent: int
    block_shingles: int
    keep: Callable[[DataFrame], DataFrame]

    def all_links(self) -> DataFrame:
        """Return rows of ``set_id``, a match count ``partners`` and a local component ``root``.

        Summing ``partners`` per set gives its number of linked documents, excluding its own copies.
        """
        return self._links_between(self._blocks(self._anchored()))

    def spanning_links(self) -> DataFrame:
        """Return ``set_id`` to ``root`` links with the same connectivity as :meth:`all_links`.

        Blocks in a large group are initially compared only with its first block. Sets connected in
        that pass need not be compared with each other, so huge near-duplicate groups scale linearly.
        """
        assignments = self._blocks(self._anchored())
        large_groups = assignments.where(col("pieces") > LARGE_GROUP_BLOCKS)
        if large_groups.isEmpty():
            return self._links_between(assignments)
        star_pairs = large_groups.select(
            "block", col("first_block").alias("other")
        ).distinct()
        star_links = self._compare(large_groups, star_pairs)
        components = connected_components(
            star_links.selectExpr("set_id AS src", "root AS dst")
        )
        labelled = assignments.join(
            components.toDF("set_id", "component"), "set_id", "left"
        )
        labelled = labelled.withColumn("component", coalesce("component", "set_id"))
        exceeds_block_size = (F.sum("weight") > self.block_shingles).alias("settled")
        labelled = skew_join(
            labelled, labelled.groupBy("component").agg(exceeds_block_size), "component"
        )
        regrouped = labelled.withColumn("group", expr("if(settled, component, group)"))
        return star_links.union(self._links_between(self._blocks(regrouped)))

    def _anchored(self) -> DataFrame:
        """Group candidate sets by the minimum ``set_id`` in their largest signature bucket.

        Any grouping would give the same links; this one keeps the number of block pairs low.
        """
        weight = greatest(size("tokens"), lit(MIN_SET_WEIGHT)).alias("weight")
        postings = self.signed.select(
            "set_id", weight, explode("signatures").alias("signature")
        )
        buckets = postings.groupBy("signature").agg(
            count("*").alias("held"), F.min("set_id").alias("first")
        )
        return (
            skew_join(postings, buckets.where("held > 1"), "signature")
            .groupBy("set_id", "weight")
            .agg(
                expr("min(struct(-held, first)).first AS group"),
                lit(False).alias("settled"),
            )
        )

    def _blocks(self, grouped: DataFrame) -> DataFrame:
        """Hash-partition groups into blocks. Blocks of a ``settled`` group share a ``family``."""
        block_counts = grouped.groupBy("group", "settled")
        block_counts = block_counts.agg(
            ceil(F.sum("weight") / self.block_shingles).alias("pieces")
        )
        members = grouped.select("set_id", "weight", "group", "settled")
        return self.keep(
            skew_join(members, block_counts, "group", "settled")
            .selectExpr(
                "*", "xxhash64(group, settled, pmod(xxhash64(set_id), pieces)) AS block"
            )
            .selectExpr("*", "xxhash64(group, settled, 0L) AS first_block")
            .selectExpr(
                "* EXCEPT (settled)", "if(settled, xxhash64(group), block) AS family"
            )
        )

    def _links_between(self, assignments: DataFrame) -> DataFrame:
        """Find links within non-``settled`` blocks and across families sharing enough signatures."""
        min_shared = min_shared_signatures("n_shingles", self.percent).alias("needed")
        postings = (
            self.signed.select("set_id", "signatures", min_shared)
            .join(assignments, "set_id")
            .select(
                explode("signatures").alias("signature"), "family", "block", "needed"
            )
            .groupBy("signature", "family", "block")
            .agg(F.min("needed").alias("needed"))
        )
        # Signatures that span the same blocks produce the same pairs, so deduplicate them.
        signature_spans = postings.groupBy("signature").agg(
            (F.min("family") < F.max("family")).alias("bridges"),
            bit_xor("block").alias("checksum"),
            bit_xor(xxhash64("block", "needed")).alias("second_checksum"),
        )
        representatives = signature_spans.where("bridges").groupBy(
            "checksum", "second_checksum"
        )
        representatives = representatives.agg(
            F.min("signature").alias("signature"), count("*").alias("alike")
        )
        shared_postings = self.keep(
            skew_join(
                postings, representatives.select("signature", "alike"), "signature"
            )
        )
        other_postings = shared_postings.drop("alike").toDF(
            "signature", "other_family", "other", "other_needed"
        )
        families = other_postings.select("signature", "other_family").distinct()
        candidates = skew_join(shared_postings, families, "signature").where(
            "family < other_family"
        )
        # A linked pair's signature contributions sum to at least 1; allow for rounding error.
        cross_pairs = (
            skew_join(candidates, other_postings, "signature", "other_family")
            .groupBy("block", "other")
            .agg(expr("sum(alike / greatest(needed, other_needed)) > 0.999 AS enough"))
            .where("enough")
            .drop("enough")
        )
        self_pairs = assignments.where("family = block").select("block", "block")
        return self._compare(assignments, cross_pairs.union(self_pairs).distinct())

    def _compare(self, assignments: DataFrame, pairs: DataFrame) -> DataFrame:
        """Find the links for each (``block``, ``other``) pair of blocks."""
        sets = collect_list(struct("set_id", "n_shingles", "copies", "tokens")).alias(
            "sets"
        )
        blocks = self.keep(
            self.signed.join(assignments, "set_id").groupBy("block").agg(sets)
        )
        pairs = pairs.withColumn("other", nullif(col("other"), col("block")))
        with_other_sets = skew_join(
            pairs, blocks.toDF("other", "other_sets"), "other", how="left"
        )
        paired_blocks = skew_join(with_other_sets, blocks, "block").select(
            "sets", "other_sets"
        )
        threshold_pct = self.percent

        @frugal
        def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for columns in (batch.columns for batch in batches):
                links = [
                    _find_links(left.values, right.values, threshold_pct)
                    for left, right in zip(*columns)
                ]
                yield pa.record_batch(
                    list(np.hstack(links)), names=["set_id", "partners", "root"]
                )

        return self.keep(
            paired_blocks.mapInArrow(verify, "set_id long, partners long, root long")
        )


def _find_links(
    block: pa.StructArray, other: pa.StructArray | None, threshold_pct: int
) -> np.ndarray:
    """Return stacked set ids, match counts and roots for links within a block or between two."""
    sets = block if other is None else pa.concat_arrays([block, other])
    *numeric_columns, tokens = sets.flatten()
    ids, sizes, copies = (column.to_numpy() for column in numeric_columns)
    left = slice(0, len(block))
    right = slice(0 if other is None else len(block), len(sets))
    intersections = _count_intersections(tokens, left, right)
    adjacency = np.zeros((len(sets), len(sets)), bool)
    adjacency[left, right] = 100 * intersections >= threshold_pct * (
        sizes[left, None] + sizes[right] - intersections
    )
    adjacency = adjacency | adjacency.T
    np.fill_diagonal(adjacency, False)
    roots = np.arange(len(sets))
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) != roots
    ).any():
        roots = min_roots[min_roots]
    return np.stack([ids, adjacency @ copies, ids[roots]])[:, adjacency.any(axis=1)]


def _count_intersections(sets: pa.ListArray, left: slice, right: slice) -> np.ndarray:
    """Count the tokens shared by each left and right set using binary matrix products."""
    rows = pc.list_parent_indices(sets).to_numpy()
    columns, _ = pd.factorize(sets.flatten().to_numpy())
    is_shared = np.bincount(columns) > 1
    rows = rows[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    intersections = np.zeros(
        (left.stop - left.start, right.stop - right.start), np.int64
    )
    num_columns = int(is_shared.sum())
    chunk_size = max(MAX_MATRIX_CELLS // len(sets), 1)
    for start in range(0, num_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        membership = np.zeros(
            (len(sets), min(chunk_size, num_columns - start)), np.float32
        )
        membership[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (membership[left] @ membership[right].T).astype(np.int64)
    return intersections
