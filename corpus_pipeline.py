"""Corpus preprocessing pipeline: four document filters followed by BPE tokenization.

Each stage consumes the previous stage's output and processes the full text without truncation.
Filters preserve all input columns, regardless of column names or null values. Duplicate rows get
the same filter result until the third stage deduplicates them; rows with a null id are filtered
normally but never treated as duplicates. Documents exactly at a filter threshold are kept, except
that the similarity and edit-distance thresholds are inclusive and count as a match. All stages
support empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from tillhouse.llm import bpe
from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import mark_leaks
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.language import fit_languages, label_languages
from tillhouse.llm.toxicity import fit_severity, grade_severity
from tillhouse.sources.scratch import materialize

# Set low so that documents are not dropped for quotations or boilerplate in other languages.
MIN_LANGUAGE_SHARE = 0.25


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity grade above 0.

    The model is trained on the labelled documents in ``data_dir``. Null and empty texts are
    treated as non-toxic and kept. If there are no labels, all documents are kept.
    """
    model = fit_severity(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    return grade_severity(_wrap_rows(docs), model).filter("grade <= 0").select("row.*")


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents where a single known language accounts for at least 25% of the letters.

    The model is trained on documents with a non-null ``lang``, and predictions use only the text.
    Texts that are null or contain no letters are dropped. If the model has no languages, all other
    documents are kept.
    """
    model = fit_languages(docs)
    keep_condition = (
        col("score") >= MIN_LANGUAGE_SHARE if model.languages else size("spans") > 0
    )
    return (
        label_languages(_wrap_rows(docs), model).filter(keep_condition).select("row.*")
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item from ``data_dir``; keep null and empty texts."""
    flagged_df = mark_leaks(_wrap_rows(docs), read_table(spark, data_dir, "benchmark"))
    return flagged_df.filter("NOT contaminated").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the ``text`` column with ``token_ids`` and ``n_tokens``.

    Existing columns with those names are overwritten. Null and empty texts produce no tokens.
    """
    encoded_df = bpe.encode(docs, bpe.load_default_vocabulary())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run each stage on the ``sf_dir`` documents, materializing results in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` plus a ``row`` struct that protects input columns from being overwritten."""
    return docs.select("text", struct("*").alias("row"))
