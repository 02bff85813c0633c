"""Queries that apply the corpus operators to the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    length,
    lit,
    size,
    sort_array,
    transform,
)

from tillhouse.llm import bpe, neighbours
from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import mark_leaks
from tillhouse.llm.jaccard_join import find_similarity_components
from tillhouse.llm.language import fit_languages, label_languages
from tillhouse.llm.licenses import CORE_NOTICES, find_notices
from tillhouse.llm.main_text import extract_main_text
from tillhouse.llm.quality import classify_quality
from tillhouse.llm.toxicity import fit_severity, grade_severity
from tillhouse.llm.training import held_out

QUERY_ID_MODULUS = 20
NUM_NEIGHBOURS = 20


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text and its length in code points."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and spans, excluding held-out rows from training."""
    docs_df = read_table(spark, data_dir, "documents")
    labelled_df = label_languages(docs_df, fit_languages(docs_df.filter(~held_out())))
    return labelled_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links at Jaccard similarity 0.75 on five-word shingles."""
    return find_similarity_components(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.search(
        neighbours.build_index(vectors_df), queries_df, NUM_NEIGHBOURS
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of the token ids and decoded text."""
    tokenized_df = bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), bpe.load_default_vocabulary()
    )
    return tokenized_df.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding held-out labels from training."""
    labels_df = read_table(spark, data_dir, "labels").filter(~held_out())
    scored_df = classify_quality(read_table(spark, data_dir, "documents"), labels_df)
    predicted = col("keep").cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "strength"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence notices in each document.

    The ``base`` columns and the word positions describe exact matches of the four core phrases.
    ``labels`` covers all notices, including fuzzy matches, and ``score`` is the best match's
    similarity: 1 - edit distance / phrase length.
    """
    notices_df = find_notices(read_table(spark, data_dir, "documents"))
    core_matches = F.filter(
        "notices", lambda x: (x.edits == 0) & x.phrase.isin(*CORE_NOTICES)
    )
    similarities = transform("notices", lambda x: 1 - x.edits / length(x.phrase))
    return notices_df.withColumn("base", core_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        _format_labels("base.label").alias("base_labels"),
        _format_labels("notices.label").alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        "notices",
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity grade and expected severity; any grade above 0 is toxic."""
    docs_df = read_table(spark, data_dir, "documents")
    graded_df = grade_severity(
        docs_df, fit_severity(docs_df, read_table(spark, data_dir, "labels"))
    )
    return graded_df.selectExpr(
        "doc_id", "grade > 0 AS toxic", "grade", "expected_severity"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matched items and their positions."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged_df = mark_leaks(docs_df, benchmark_df)
    return flagged_df.selectExpr(
        "doc_id", "contaminated", "bigint(size(leaks)) AS n_items", "leaks"
    )


def _format_labels(labels_col: str) -> Column:
    return array_join(sort_array(array_distinct(labels_col)), ",")
