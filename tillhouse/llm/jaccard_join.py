"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prefilter documents with too many unique shingles to match any other (see ``shingles``).
2. Deduplicate identical shingle sets, so exact duplicates add no further cost.
3. Count shingle frequencies over the distinct sets and build prefix signatures (see ``signatures``).
4. Compare sets that share enough signatures in blocks of bounded size (see ``verification``).
5. Merge the resulting links into connected components.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    first,
    max_by,
    struct,
)

from tillhouse.llm.batches import (
    add_batch_columns,
    frugal,
    build_list_array,
    lengths_to_offsets,
    iter_slices,
    small_batches,
    sanitize_text,
)
from tillhouse.llm.shingles import screen_documents, build_shingle_sets
from tillhouse.llm.signatures import build_prefix_signatures
from tillhouse.llm.verification import SimilarityVerifier
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import anti_join, sieve, split_by_prefilter, skew_join
from tillhouse.sources.scratch import Workspace, releasing_shuffles


def find_similarity_components(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold_percent: int = 75,
    class_limits: Sequence[int] = (16, 1024),
    block_shingles: int = 1 << 17,
    count_links: bool = True,
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked if 100 * intersection >= ``threshold_percent`` * union for their sets
    of ``shingle_size``-word shingles. ``n_links`` counts linked documents, including exact
    duplicates, and ``component_id`` is the smallest id in the connected component.
    ``class_limits`` and ``block_shingles`` affect only performance. Counting every link among many
    distinct near-duplicates is quadratic; ``count_links=False`` avoids this and omits ``n_links``.

    Null texts and texts without words have no shingles and no links. Texts are never truncated.
    Rows with a null id are dropped, and rows sharing an id are treated as one document with the
    lexicographically greatest text. Empty input gives an empty result. No other columns are read,
    so their names cannot conflict.
    """
    if not 50 <= threshold_percent <= 100:
        raise ValueError("percent must be between 50 and 100")
    texts = docs.select(col("doc_id").cast("long"), sanitize_text(text).alias("text"))
    texts = texts.filter("doc_id IS NOT NULL")
    workspace = Workspace(docs.sparkSession)
    with releasing_shuffles(docs.sparkSession), small_batches(docs.sparkSession):
        screened = workspace.keep(
            screen_documents(texts, shingle_size, threshold_percent)
        )
        doc_sets = workspace.keep(
            _build_shingle_sets(
                texts, screened.filter("contender").select("doc_id"), shingle_size
            )
        )
        distinct_sets = workspace.keep(_deduplicate_sets(doc_sets))
        sets_with_signatures = workspace.keep(
            _add_signatures(distinct_sets, threshold_percent, class_limits)
        )
        verifier = SimilarityVerifier(
            sets_with_signatures, threshold_percent, block_shingles, workspace.keep
        )
        links = verifier.all_links() if count_links else verifier.spanning_links()
        singletons = screened.filter("NOT contender").selectExpr(
            "doc_id", "n_shingles", "doc_id", "0L"
        )
        components = _assign_components(doc_sets, distinct_sets, links).union(
            singletons
        )
        return workspace.advance(
            components if count_links else components.drop("n_links")
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold_percent: int = 75,
    text: str = "text",
) -> DataFrame:
    """Keep the lowest-id document in each component from :func:`find_similarity_components`.

    Among rows sharing an id, one with the lexicographically greatest text is kept. Rows with a null
    id are never compared and are all kept. The columns are unchanged. Only the texts of candidates
    for removal are shuffled.
    """
    components = find_similarity_components(
        docs, shingle_size, threshold_percent, count_links=False, text=text
    )
    ids_to_drop = components.filter("doc_id != component_id").select("doc_id")
    rows = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), struct("*").alias("row")
    )
    duplicate_ids = rows.groupBy("doc_id").count().filter("count > 1").drop("count")
    candidate_rows, passthrough_rows = split_by_prefilter(
        rows, ids_to_drop.union(duplicate_ids)
    )
    versions = anti_join(candidate_rows, ids_to_drop).select("row.*")
    versions = versions.select(
        "doc_id", sanitize_text(text).alias("text"), struct("*").alias("row")
    )
    deduplicated = versions.groupBy("doc_id").agg(max_by("row", "text").alias("row"))
    return (
        passthrough_rows.select("row.*")
        .union(deduplicated.select("row.*"))
        .union(docs.filter("doc_id IS NULL"))
    )


def _build_shingle_sets(
    texts: DataFrame, doc_ids: DataFrame, shingle_size: int
) -> DataFrame:
    """Build the shingle set and its 128-bit digest for each document in ``doc_ids``."""

    def shingle_batches(batches: Iterator[pa.Array]):
        for batch in batches:
            sizes, tokens = build_shingle_sets(batch, shingle_size)
            shingle_sets = (
                tokens[start:end] for start, end in pairwise(lengths_to_offsets(sizes))
            )
            digests = [
                blake2b(shingle_set, digest_size=16).digest()
                for shingle_set in shingle_sets
            ]
            yield sizes, digests, build_list_array(sizes, tokens)

    prefiltered = (
        sieve(texts, doc_ids).groupBy("doc_id").agg(F.max("text").alias("text"))
    )
    schema = "n_shingles long, digest binary, tokens array<long>"
    matched = prefiltered.join(doc_ids, "doc_id", "left_semi")
    return add_batch_columns(matched, col("text"), schema, shingle_batches).drop("text")


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its smallest document id and its document count."""
    return (
        doc_sets.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("doc_id").alias("set_id"),
            count("*").alias("copies"),
            first("tokens").alias("tokens"),
        )
    )


def _add_signatures(
    distinct_sets: DataFrame, threshold_percent: int, class_limits: Sequence[int]
) -> DataFrame:
    """Return the sets that could match another, with their shared ``tokens`` and ``signatures``."""
    postings = distinct_sets.select(
        "set_id", "n_shingles", "copies", explode("tokens").alias("token")
    )
    shared_tokens = (
        postings.groupBy("token")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    candidate_sets = (
        skew_join(postings, shared_tokens, "token")
        .groupBy("set_id", "n_shingles", "copies")
        .agg(collect_list(struct("frequency", "token")).alias("ranked"))
        .filter(f"100 * bigint(size(ranked)) >= {threshold_percent} * n_shingles")
    )

    def compute_signatures(size: int, entries: pa.StructArray) -> np.ndarray:
        frequencies, tokens = (column.to_numpy() for column in entries.flatten())
        order = np.lexsort((tokens, frequencies))
        return build_prefix_signatures(
            tokens[order], frequencies[order], size, threshold_percent, class_limits
        )

    @frugal
    def add_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["ranked"])
        ):
            sizes, token_frequencies = rows["n_shingles"].to_pylist(), rows["ranked"]
            signatures = [
                compute_signatures(size, entries.values)
                for size, entries in zip(sizes, token_frequencies)
            ]
            tokens = build_list_array(
                token_frequencies.value_lengths().to_numpy(),
                token_frequencies.flatten().field("token"),
            )
            rows = rows.drop_columns("ranked").append_column("tokens", tokens)
            yield rows.append_column(
                "signatures", pa.array(signatures, pa.list_(pa.int64()))
            )

    schema = "set_id long, n_shingles long, copies long, tokens array<long>, signatures array<long>"
    return candidate_sets.mapInArrow(add_batch_signatures, schema)


def _assign_components(
    doc_sets: DataFrame, distinct_sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute each set's component and link count, and join them back to its documents."""
    components = connected_components(links.selectExpr("set_id AS src", "root AS dst"))
    link_counts = links.groupBy("set_id").agg(F.sum("partners").alias("partners"))
    set_components = (
        distinct_sets.join(link_counts, "set_id", "left")
        .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .selectExpr(
            "digest",
            "coalesce(component, set_id) AS component_id",
            "copies - 1 + coalesce(partners, 0) AS n_links",
        )
    )
    return skew_join(doc_sets, set_components, "digest", how="left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )
