"""Prefix filtering with k-wise signatures for set similarity joins (based on Wang et al., 2016).

Tokens are sorted by ascending frequency and grouped into frequency classes. Class-k tokens are
indexed only in combinations of k, which are far more selective than single tokens. To limit the
number of combinations, each class is hash-partitioned into buckets, and tokens combine only within
their bucket.

A set that shares no combination with n tokens of a class-k bucket lacks at least n - k + 1 of them.
The prefix is extended until these guaranteed mismatches exceed what the similarity threshold allows.
Extending it by a further margin makes similar sets share many signatures (Wang, Li and Feng, 2012),
which distinguishes them from long texts that only have a phrase in common.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillhouse.llm.batches import concat_ranges
from tillhouse.llm.words import GOLDEN_RATIO_64, mix64

# The prefix margin grows by one token per this many tokens of required overlap.
TOKENS_PER_MARGIN = 16


def min_shared_signatures(size_col: str, threshold_pct: int) -> Column:
    """Return the minimum signature overlap of similar sets, based on the smaller set's margin."""
    return expr(
        f"1 + {threshold_pct} * ({threshold_pct} * {size_col} div 100) div {100 * TOKENS_PER_MARGIN}"
    )


def build_prefix_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    set_size: int,
    threshold_pct: int,
    class_limits: Sequence[int],
) -> np.ndarray:
    """Build the signatures of a set of ``set_size`` tokens from those it shares with other sets.

    ``tokens`` must be sorted by frequency and then by value. Tokens unique to this set are the
    rarest, so they fill the start of the prefix without needing signatures. The maximum frequency
    of class k is ``class_limits[k - 1]``.
    """
    n_mismatches = len(tokens) - -(-threshold_pct * set_size // 100) + 1
    if n_mismatches > 0:
        n_mismatches += threshold_pct * set_size // (100 * TOKENS_PER_MARGIN)
    tokens = tokens.view(np.uint64)
    arities = np.searchsorted(class_limits, frequencies) + 1
    if n_mismatches <= 0 or arities[n_mismatches - 1] == 1:
        return tokens[: max(n_mismatches, 0)].view(np.int64)
    # Both sets need the same buckets, so they use the larger set's size tier, a power of two.
    tiers = range(
        set_size.bit_length() - 1, (100 * set_size // threshold_pct).bit_length()
    )
    bucket_overhead = sum(range(len(class_limits) + 1))
    signatures = []
    for tier in tiers:
        # Cap the bucket count so the tier's smallest set has enough tokens to extend its prefix.
        n_buckets = (threshold_pct**2 << tier) // (2 * bucket_overhead * 100**2)
        signatures += (
            _hash_combinations(tokens, arities, n_mismatches, n_buckets)
            if n_buckets
            else [tokens[:n_mismatches]]
        )
    return np.unique(np.concatenate(signatures)).view(np.int64)


def _hash_combinations(
    tokens: np.ndarray, arities: np.ndarray, n_mismatches: int, n_buckets: int
) -> list[np.ndarray]:
    """Hash the per-bucket combinations of the shortest prefix that guarantees ``n_mismatches``."""
    buckets = arities * n_buckets + (tokens % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    n_preceding = np.empty_like(order)
    n_preceding[order] = np.arange(len(order)) - np.searchsorted(
        buckets[order], buckets[order]
    )
    prefix_length = np.flatnonzero(n_preceding + 1 >= arities)[n_mismatches - 1] + 1
    order = order[order < prefix_length]
    tokens = tokens[order]
    arities = arities[order]
    buckets = buckets[order]
    n_following = (
        np.searchsorted(buckets, buckets, side="right") - np.arange(prefix_length) - 1
    )
    signatures = []
    last_indices = np.arange(prefix_length)
    hashes = tokens
    for arity in range(1, arities[-1] + 1):
        is_complete = arities[last_indices] == arity
        signatures.append(hashes[is_complete])
        last_indices = last_indices[~is_complete]
        hashes = mix64(hashes[~is_complete] + GOLDEN_RATIO_64)
        hashes = np.repeat(hashes, n_following[last_indices])
        last_indices = concat_ranges(last_indices + 1, n_following[last_indices])
        hashes += tokens[last_indices]
    return signatures
