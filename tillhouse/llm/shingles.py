"""Word shingle sets, and a cheap near-duplicate prefilter with no false negatives."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.llm.batches import frugal, lengths_to_offsets, concat_ranges, iter_slices
from tillhouse.llm.words import NON_BLANK, Words, mix64, hash_ngrams

SLICE_BYTES = 4 << 20
# Each prefilter bucket receives the shingles from about this many bytes of stored input.
BUCKET_INPUT_BYTES = 2 << 20
BUCKETS_PER_TASK = 32
MIN_BUCKETS = 512
MAX_BUCKETS = 1 << 28


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle count and the concatenated sets, each as sorted 64-bit hashes.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words yields a single shingle of all its words; one without words yields none.
    """
    words = Words(pc.ascii_lower(texts), NON_BLANK)
    hashes = words.hashes()
    n_ngrams = np.maximum(words.counts - shingle_size + 1, 0)
    counts = np.maximum(n_ngrams, words.counts > 0)
    offsets = lengths_to_offsets(counts)
    shingles = np.empty(offsets[-1], np.uint64)
    ngrams = hash_ngrams(hashes, shingle_size)
    shingles[np.repeat(n_ngrams > 0, counts)] = ngrams[
        concat_ranges(words.firsts[:-1], n_ngrams)
    ]
    for text_index in np.flatnonzero(counts > n_ngrams):
        word_hashes = hashes[words.firsts[text_index] : words.firsts[text_index + 1]]
        shingles[offsets[text_index]] = hash_ngrams(word_hashes, len(word_hashes))[0]
    shingles = mix64(shingles).view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return (
        np.diff(lengths_to_offsets(is_first_occurrence)[offsets]),
        shingles[is_first_occurrence],
    )


def screen_documents(
    texts_df: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Return ``n_shingles`` and a near-duplicate candidate flag, ``contender``, per ``doc_id``.

    A document can reach the similarity threshold only if ``threshold_pct`` percent of its shingles
    occur in other documents. Most fail this check, which uses packed 32-bit fingerprints at a few
    bytes per shingle. Hash collisions can only add false positives. Duplicate ids always pass.

    A shingle that repeats within a slice is known to be shared, so it is shuffled once without its
    document ids. Even one that occurs in every document adds a single entry per slice to its bucket.
    """
    n_buckets = _estimate_bucket_count(texts_df)

    @frugal
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[row_slice]
                for row_slice in iter_slices(batch["text"], SLICE_BYTES)
            ):
                yield _pack_shingle_buckets(
                    rows["doc_id"].to_numpy(), rows["text"], shingle_size, n_buckets
                )

    schema = (
        "bucket long, prints binary, holders binary, repeated binary, documents binary"
    )
    # Sort so that a retried task produces the same slices and the same packed rows.
    counts_df = (
        texts_df.sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_batches, schema)
        .groupBy("bucket")
        .applyInArrow(
            _count_shared_shingles,
            "doc_id long, versions long, n_shingles long, shared long",
        )
    )
    return counts_df.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"),
        expr(
            f"sum(versions) > 1 OR 100 * sum(shared) >= {threshold_pct} * greatest(max(n_shingles), 1)"
        ).alias("contender"),
    )


def _estimate_bucket_count(df: DataFrame) -> int:
    """Choose enough buckets to keep each small: by input size if known, otherwise by task count."""
    by_size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    by_size //= BUCKET_INPUT_BYTES
    by_tasks = BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(by_size if by_size <= MAX_BUCKETS else by_tasks, MIN_BUCKETS)


def _pack_shingle_buckets(
    ids: np.ndarray, texts: pa.Array, shingle_size: int, n_buckets: int
) -> pa.RecordBatch:
    """Hash-partition a slice's shingles into one row of packed arrays per non-empty bucket."""
    sizes, shingles = build_shingle_sets(texts, shingle_size)
    text_indices = np.repeat(np.arange(len(ids)), sizes)
    is_shared = pd.Series(shingles).duplicated(keep=False).to_numpy()
    singletons = shingles[~is_shared]
    repeated = pd.unique(shingles[is_shared])
    doc_stats = np.column_stack(
        [ids, sizes, np.bincount(text_indices[is_shared], minlength=len(ids))]
    )

    def sort_by_bucket(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        buckets = (hashes.view(np.uint64) >> np.uint64(32)) * np.uint64(
            n_buckets
        ) >> np.uint64(32)
        buckets = buckets.astype(np.min_scalar_type(n_buckets))
        order = np.argsort(buckets, kind="stable")
        return buckets[order], order

    singleton_buckets, singleton_order = sort_by_bucket(singletons)
    repeated_buckets, repeated_order = sort_by_bucket(repeated)
    # Per-document statistics use the same shuffle and can go to any bucket.
    doc_buckets, doc_order = sort_by_bucket(
        mix64((ids + np.arange(len(ids))).view(np.uint64))
    )
    used_buckets = np.sort(
        pd.unique(np.concatenate([singleton_buckets, repeated_buckets, doc_buckets]))
    )
    # Delta-encode the document ids within each packed row so that they compress well.
    id_deltas = ids[text_indices[~is_shared][singleton_order]]
    id_deltas[1:] -= id_deltas[:-1] * (singleton_buckets[1:] == singleton_buckets[:-1])

    def pack_column(buckets: np.ndarray, values: np.ndarray) -> pa.Array:
        ends = np.searchsorted(buckets, used_buckets, side="right") * values[:1].nbytes
        buffers = [
            None,
            pa.py_buffer(np.append(0, ends).astype(np.int32)),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(used_buckets), buffers)

    return pa.record_batch(
        {
            "bucket": used_buckets.astype(np.int64),
            "prints": pack_column(
                singleton_buckets, singletons[singleton_order].astype(np.int32)
            ),
            "holders": pack_column(singleton_buckets, id_deltas),
            "repeated": pack_column(
                repeated_buckets, repeated[repeated_order].astype(np.int32)
            ),
            "documents": pack_column(doc_buckets, doc_stats[doc_order]),
        }
    )


def _count_shared_shingles(parcels: pa.Table) -> pa.Table:
    """Count each document's shingles in this bucket that also occur in another slice."""

    def unpack_column(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(parcels[name].to_pylist()), dtype)

    fingerprints = unpack_column("prints", np.int32)
    all_fingerprints = pd.Series(
        np.concatenate([fingerprints, unpack_column("repeated", np.int32)])
    )
    shared = np.flatnonzero(
        all_fingerprints.duplicated(keep=False).to_numpy()[: len(fingerprints)]
    )
    starts = lengths_to_offsets(pc.binary_length(parcels["prints"]).to_numpy() // 4)
    prefix_sums = lengths_to_offsets(unpack_column("holders", np.int64))
    matched_ids = (
        prefix_sums[shared + 1]
        - prefix_sums[starts[np.searchsorted(starts, shared, "right") - 1]]
    )
    matched_ids, counts = np.unique(matched_ids, return_counts=True)
    ids, sizes, in_slice_counts = unpack_column("documents", np.int64).reshape(-1, 3).T
    return pa.table(
        {
            "doc_id": np.concatenate([ids, matched_ids]),
            "versions": np.repeat([1, 0], [len(ids), len(matched_ids)]),
            "n_shingles": np.concatenate([sizes, np.zeros_like(counts)]),
            "shared": np.concatenate([in_slice_counts, counts]),
        }
    )
