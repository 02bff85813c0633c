"""Detect benchmark contamination in training documents using approximate word-level matching.

An item that allows k word edits is split into k + 1 pieces, so any match must contain at least one
piece unchanged. Exact piece matches are found by hashing, and the surrounding words are verified
with Myers' bit-parallel edit distance (1999). No match within the edit budget is missed.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import count, pairwise
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from tillhouse.llm.batches import (
    BatchFunction,
    add_batch_columns,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    sanitize_text,
)
from tillhouse.llm.words import ALPHANUMERIC, Words, normalize_texts, hash_ngrams
from tillhouse.sources.scratch import materialize

LEAKS_TYPE = (
    "array<struct<item_id: long, words: long, edits: long, start: long, end: long>>"
)
# Maximum number of leading words hashed into a piece's lookup key. Hits are then compared in full.
INDEX_KEY_WORDS = 5
# Stride, in words, between consecutive excerpts of an item.
EXCERPT_STRIDE = 4
# Approximate batch size for filtering index hits.
HITS_AT_ONCE = 1 << 16


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    words_per_edit: int = 5,
    excerpt_words: int | None = 20,
    min_item_chars: int = 20,
    block_bytes: int = 8 << 20,
    text: str = "text",
) -> DataFrame:
    """Add ``leaks`` (the matching ``benchmark(item_id, text)`` items) and a ``contaminated`` flag.

    Words are case-insensitive alphanumeric runs. An item has leaked if a span of the document
    differs from it by at most one word insertion, deletion or substitution per ``words_per_edit``
    item words. To detect partial quotations, longer items are also searched as overlapping excerpts
    of ``excerpt_words`` words. Each leak reports the length in ``words`` of the full item (or, if
    that does not match, its first matching excerpt), the minimum number of ``edits``, and the
    match's ``start`` and ``end`` in code points. Ties are broken by the earliest end position.

    The documents are never shuffled. The benchmark is sent to the executors in blocks of about
    ``block_bytes``, with one pass over the documents per block.

    Null or empty documents are not flagged. Items that are null, contain no words or are shorter
    than ``min_item_chars`` are ignored because they are not evidence of contamination. Items are
    deduplicated, while duplicate documents are preserved. Texts are never truncated, and an empty
    benchmark flags nothing. Other columns pass through unchanged, except that existing columns with
    the same names as the output columns are overwritten.
    """
    if words_per_edit < 2:
        raise ValueError("words_per_edit must be at least 2")
    items_df = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    items_df = items_df.where(F.length("text") >= min_item_chars).distinct()
    num_blocks = math.ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    temp_col = f"_{uuid4().hex}"
    result_df = docs.withColumn("leaks", array().cast(LEAKS_TYPE))
    for block in range(num_blocks):
        block_df = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        search = _make_searcher(block_df.toArrow(), words_per_edit, excerpt_words)
        result_df = add_batch_columns(
            result_df, sanitize_text(text), f"{temp_col} {LEAKS_TYPE}", search
        )
        result_df = result_df.withColumn(
            "leaks", sort_array(concat("leaks", temp_col))
        ).drop(temp_col)
        if block < num_blocks - 1:
            result_df = materialize(result_df)
    return result_df.withColumn("contaminated", F.size("leaks") > 0)


def closest_end(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of ``text`` closest to ``pattern``.

    Each column of the distance matrix is stored as two bit vectors of positive and negative
    vertical deltas. Python's arbitrary-precision integers support any pattern length.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & full_mask
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _make_searcher(
    items: pa.Table, words_per_edit: int, excerpt_words: int | None
) -> BatchFunction:
    def search(batches: Iterator[pa.Array]):
        index = _PieceIndex(items, words_per_edit, excerpt_words)
        return ([index.leaks(texts)] for texts in batches)

    return search


class _PieceIndex:
    """Index of the pieces of a block's patterns (items and excerpts), keyed by prefix hash."""

    def __init__(self, items: pa.Table, words_per_edit: int, excerpt_words: int | None):
        words = Words(normalize_texts(items["text"].combine_chunks()), ALPHANUMERIC)
        self.ids = items["item_id"].combine_chunks()
        self.hashes = words.hashes()
        self.items, self.firsts, self.sizes = _build_patterns(words, excerpt_words)
        self.budgets = self.sizes // words_per_edit
        self.rare_words = _RareWordFilter(
            self.hashes, self.firsts, self.sizes, self.budgets
        )
        piece_counts = self.budgets + 1
        self.pattern = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        size = self.sizes[self.pattern]
        self.offset = size * piece_idx // piece_counts[self.pattern]
        self.length = size * (piece_idx + 1) // piece_counts[self.pattern] - self.offset
        self.start = self.firsts[self.pattern] + self.offset
        self.lookups = {}
        key_lengths = np.minimum(self.length, INDEX_KEY_WORDS)
        for key_length in np.unique(key_lengths).tolist():
            pieces = np.flatnonzero(key_lengths == key_length)
            keys = hash_ngrams(self.hashes, key_length)[self.start[pieces]]
            order = np.argsort(keys)
            unique_keys, offsets, counts = np.unique(
                keys[order], return_index=True, return_counts=True
            )
            self.lookups[key_length] = (
                pd.Index(unique_keys),
                offsets,
                counts,
                pieces[order],
            )

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of leaks for each text, with one entry per matching item."""
        words = Words(normalize_texts(texts), ALPHANUMERIC)
        hashes = words.hashes()
        matches = {}
        for (row, pattern), starts in sorted(self._candidates(words, hashes).items()):
            if (row, self.items[pattern]) not in matches:
                if match := self._verify(
                    pattern, starts, hashes, *words.firsts[row : row + 2]
                ):
                    matches[row, self.items[pattern]] = (self.sizes[pattern], *match)
        table = np.array([(*key, *matches[key]) for key in sorted(matches)], np.int64)
        rows, items, sizes, edits, first_word, last_word = table.reshape(-1, 6).T
        columns = [
            self.ids.take(items),
            sizes,
            edits,
            *words.spans(first_word, last_word),
        ]
        leaks = pa.StructArray.from_arrays(
            columns, ["item_id", "words", "edits", "start", "end"]
        )
        return build_list_array(np.bincount(rows, minlength=len(texts)), leaks)

    def _candidates(
        self, words: Words, hashes: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (row, pattern) pair to the start positions implied by exact piece matches."""
        candidates = defaultdict(set)
        row_indices = words.owners()
        postings = self.rare_words.places(hashes)
        for hits, pieces in self._hits(hashes):
            patterns = self.pattern[pieces]
            starts = hits - self.offset[pieces]
            has_rare_word = self.rare_words.occur_near(postings, patterns, starts)
            for hit, piece in zip(
                hits[has_rare_word].tolist(), pieces[has_rare_word].tolist()
            ):
                length = self.length[piece]
                piece_hashes = self.hashes[self.start[piece] :][:length]
                if length <= INDEX_KEY_WORDS or np.array_equal(
                    piece_hashes, hashes[hit:][:length]
                ):
                    candidates[row_indices[hit], self.pattern[piece]].add(
                        hit - self.offset[piece]
                    )
        return candidates

    def _hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of word positions and the pieces whose prefixes match at them."""
        for key_length, (keys, offsets, counts, pieces) in self.lookups.items():
            slots = keys.get_indexer(hash_ngrams(hashes, key_length))
            hits = np.flatnonzero(slots >= 0)
            batch_ids = np.cumsum(counts[slots[hits]]) // HITS_AT_ONCE
            for batch in np.split(hits, np.flatnonzero(np.diff(batch_ids)) + 1):
                fanout = counts[slots[batch]]
                yield batch.repeat(fanout), pieces[
                    concat_ranges(offsets[slots[batch]], fanout)
                ]

    def _verify(
        self,
        pattern_idx: int,
        starts: set[int],
        hashes: np.ndarray,
        text_start: int,
        text_end: int,
    ) -> tuple[int, int, int] | None:
        """Return (edits, first word, last word) for the best match, or None if over budget."""
        pattern = self.hashes[self.firsts[pattern_idx] :][
            : self.sizes[pattern_idx]
        ].tolist()
        matches = []
        for low, high in _iter_candidate_windows(
            starts, len(pattern), self.budgets[pattern_idx]
        ):
            low = max(low, text_start)
            high = min(high, text_end)
            edits, length = closest_end(pattern, hashes[low:high].tolist())
            matches.append((edits, low + length, low))
        edits, end, low = min(matches)
        if edits > self.budgets[pattern_idx]:
            return None
        _, length = closest_end(pattern[::-1], hashes[low:end][::-1].tolist())
        return edits, end - length, end - 1


class _RareWordFilter:
    """Candidate prefilter: a match with k edits must contain one of a pattern's k + 1 rarest words.

    Templated items share pieces, so one common phrase in a document can hit thousands of them.
    This filter rejects those false positives in bulk, before per-candidate verification.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        budgets: np.ndarray,
    ):
        unique_hashes, codes, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        frequency_order = np.argsort(counts, kind="stable")
        ranks = np.argsort(frequency_order)[codes][concat_ranges(offsets, sizes)]
        ranks += np.repeat(np.arange(len(sizes)) << 32, sizes)
        ranks.sort()
        rarest = (
            ranks[concat_ranges(lengths_to_offsets(sizes)[:-1], budgets + 1)]
            & 0xFFFFFFFF
        )
        self.words, vocabulary = pd.factorize(unique_hashes[frequency_order[rarest]])
        self.vocabulary = pd.Index(vocabulary)
        self.firsts = lengths_to_offsets(budgets + 1)
        self.sizes = sizes
        self.budgets = budgets

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Return sorted, bit-packed (rare word, position) postings, followed by a sentinel."""
        word_ids = self.vocabulary.get_indexer(hashes)
        positions = np.flatnonzero(word_ids >= 0)
        return np.append(
            np.sort(word_ids[positions] << 32 | positions), np.iinfo(np.int64).max
        )

    def occur_near(
        self, postings: np.ndarray, patterns: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of candidates whose match window contains a rare word of their pattern."""
        budgets = self.budgets[patterns]
        low = np.maximum(starts - budgets, 0)
        high = starts + self.sizes[patterns] + budgets
        found = np.zeros(len(patterns), bool)
        pending = np.arange(len(patterns))
        for rank in count():
            pending = pending[~found[pending] & (rank <= budgets[pending])]
            if not len(pending):
                return found
            key = self.words[self.firsts[patterns[pending]] + rank] << 32
            found[pending] = (
                postings[postings.searchsorted(key + low[pending])]
                < key + high[pending]
            )


def _build_patterns(words: Words, excerpt_words: int | None) -> np.ndarray:
    """Return rows of item indices, word offsets and sizes, with full items before excerpts."""
    full_items = np.stack(
        [np.arange(len(words.counts)), words.firsts[:-1], words.counts]
    )
    full_items = full_items[:, words.counts > 0]
    if excerpt_words is None:
        return full_items
    items, offsets, sizes = full_items[:, full_items[2] > excerpt_words]
    counts = (sizes - excerpt_words + EXCERPT_STRIDE - 1) // EXCERPT_STRIDE + 1
    steps = concat_ranges(np.zeros_like(counts), counts) * EXCERPT_STRIDE
    starts = offsets.repeat(counts) + np.minimum(
        steps, sizes.repeat(counts) - excerpt_words
    )
    return np.hstack(
        [
            full_items,
            [items.repeat(counts), starts, np.full_like(starts, excerpt_words)],
        ]
    )


def _iter_candidate_windows(
    starts: set[int], length: int, budget: int
) -> Iterator[tuple[int, int]]:
    """Yield search windows around the candidate start positions, merging any that overlap."""
    sorted_starts = sorted(starts)
    low = sorted_starts[0]
    for start, next_start in pairwise([*sorted_starts, math.inf]):
        if next_start - start > length + 2 * budget:
            yield low - budget, start + length + budget
            low = next_start
