"""An exact edit-distance self-join that avoids all-pairs comparison within a block.

Two edits affect at most two of a string's five segments, so the other three appear in the second
string, shifted by the preceding change in length (based on Li, Deng, Wang and Feng, 2011). Strings
become candidates only if they share such a signature, which covers three fifths of their
characters. The number of signatures per string does not depend on its length.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    right,
    substr,
    xxhash64,
)

from tillhouse.operators.joins import skew_join

MAX_EDITS = 2
SEGMENTS = 5

# Possible length changes of two edited segments. These cases suffice when measured from the shorter
# string or, for equal lengths, from the one whose first edited segment grows.
NON_ADJACENT_LENGTH_DELTAS = ((0, 0), (1, -1), (1, 0), (0, 1), (1, 1))
# For adjacent segments, only the combined length change matters.
ADJACENT_LENGTH_DELTAS = ((0, 0), (0, 1), (0, 2))

# (i, j, delta_i, delta_j): the two segments excluded from a signature and their length changes.
Cut = tuple[int, int, int, int]


def find_similar_texts(
    df: DataFrame, text_col: str, block_cols: Sequence[str]
) -> DataFrame:
    """Return pairs of distinct strings in the same block with an edit distance of at most two.

    Strings in ``df`` must be unique within each block. The result has the blocking columns,
    ``<text_col>_a`` < ``<text_col>_b`` and their ``distance``.
    """
    segment_pairs = list(combinations(range(SEGMENTS), 2))
    index_cuts = [(i, j, 0, 0) for i, j in segment_pairs]
    probe_cuts = [
        (i, j, *deltas)
        for i, j in segment_pairs
        for deltas in (
            ADJACENT_LENGTH_DELTAS if j == i + 1 else NON_ADJACENT_LENGTH_DELTAS
        )
    ]
    signature_index = _build_signatures(df, text_col, block_cols, index_cuts)
    probes = _build_signatures(df, text_col, block_cols, probe_cuts).selectExpr(
        "signature", f"{text_col} AS _probe"
    )
    # Spark's size estimate ignores the fan-out of the signatures, so it must not broadcast them.
    candidates = skew_join(probes, signature_index.hint("merge"), "signature")
    return (
        candidates.filter(col(text_col) != col("_probe"))
        .select(
            *block_cols,
            least(text_col, "_probe").alias(f"{text_col}_a"),
            greatest(text_col, "_probe").alias(f"{text_col}_b"),
            levenshtein(text_col, "_probe", MAX_EDITS).alias("distance"),
        )
        .filter("distance > 0")
        .distinct()
    )


def _build_signatures(
    df: DataFrame, text_col: str, block_cols: Sequence[str], cuts: list[Cut]
) -> DataFrame:
    """Hash the blocking columns and the remaining segments for each string and cut."""
    cut_cols = ("i", "j", "grown_i", "grown_j")
    i, j, delta_i, delta_j = map(col, cut_cols)
    original_length = length(text_col) - delta_i - delta_j

    def get_offset(segment: Column) -> Column:
        return (segment * original_length / SEGMENTS).cast("int")

    prefix = left(text_col, get_offset(i))
    middle = substr(
        text_col, get_offset(i + 1) + delta_i + 1, get_offset(j) - get_offset(i + 1)
    )
    suffix = right(text_col, original_length - get_offset(j + 1))
    signature = xxhash64(*block_cols, original_length, i, j, prefix, middle, suffix)
    exploded_cuts = inline(expr(f"array({', '.join(map(str, cuts))})")).alias(*cut_cols)
    return df.select(*block_cols, text_col, exploded_cuts).select(
        *block_cols, text_col, signature.alias("signature")
    )
