"""Shared training utilities: the holdout split, bounded sampling and the logistic function."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, xxhash64

NUM_FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(key: str = "doc_id") -> Column:
    """Return whether a row is in the 25% holdout fold; false for a null key."""
    return (crc32(col(key).cast("string")) % NUM_FOLDS).eqNullSafe(HELD_OUT_FOLD)


def sample_by_hash(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes, regardless of partitioning.

    Keys must be unique. Rows are prefiltered on the hash so that tasks emit little more than
    ``size`` rows in total, rather than ``size`` each.
    """
    key_hash = xxhash64(*keys)
    fraction = (1.2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *keys)
        .limit(size)
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -values))
