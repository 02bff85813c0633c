"""Skew-tolerant joins and Bloom filter prefiltering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# The Bloom filter has at most 2^21 64-bit words, giving about 1% false positives at 10M keys.
SIEVE_ADDRESS_BITS = 21


def skew_join(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Equi-join in a form that lets adaptive query execution split a hot key across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on its partitioning. Grouping by the join key just before the join (as for a
    dimension) or after it silently disables this. Comparing ``greatest(key, key)``, which equals
    the key but is opaque to the optimizer, gives the join its own partitioning. Spark still
    broadcasts a side that it finds to be small.

    ``how`` is "inner", "left", "left_semi" or "left_anti". Key columns come from the left side.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"greatest({a}, {a}) = greatest({b}, {b})" for a, b in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all of its columns."""
    return skew_join(rows, keys.distinct(), *keys.columns, how="left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, which should have few or no duplicates."""
    return skew_join(rows, keys, *keys.columns, how="left_anti")


def sieve(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the :func:`semi_join` matches plus some false positives, without shuffling ``rows``.

    Builds a Bloom filter that sets three bits per key within one word. Its size is bounded, so it
    is always safe to broadcast; too many keys only raise the false positive rate.
    """
    return split_by_prefilter(rows, keys)[0]


def split_by_prefilter(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches; see :func:`sieve`."""
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = f"shiftrightunsigned({key_hash}, {64 - SIEVE_ADDRESS_BITS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    might_match = expr(f"_word = {word_index} AND (({mask}) & ~_bits) = 0")
    bloom_filter = broadcast(bloom_filter)
    return rows.join(bloom_filter, might_match, "left_semi"), rows.join(
        bloom_filter, might_match, "left_anti"
    )


def selective_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Like :func:`semi_join`, for when few rows match; only prefiltered rows are shuffled."""
    return semi_join(sieve(rows, keys), keys)
