"""Tests for the shared word tokenization, batching and sampling utilities."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import expr, xxhash64

from tests.llm.samples import documents, sort_rows
from tillhouse.llm.batches import add_batch_columns, iter_slices, sanitize_text
from tillhouse.llm.training import sample_by_hash, held_out
from tillhouse.llm.words import ALPHANUMERIC, NON_BLANK, Words, normalize_texts


def test_hashes_match_if_and_only_if_words_are_equal():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaabé\0 \n", k=rng.randrange(80))) for _ in range(3000)
    ]
    texts += ["x" * 5000 + "a", "x" * 5000 + "b", "12345678abcdefgh abcdefgh12345678"]
    expected = [word for text in texts for word in text.split()]
    words = Words(pa.array(texts), NON_BLANK)
    assert words.spelled(slice(None)).split() == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    pairs = set(zip(expected, words.hashes().tolist()))
    assert (
        len(pairs) == len(set(expected)) == len({word_hash for _, word_hash in pairs})
    )


def test_spans_are_code_point_offsets_into_original_text():
    texts = ["İSTANBUL—Straße 😀 «Ça»", "", "…ẞ 12"]
    words = Words(normalize_texts(pa.array(texts)), ALPHANUMERIC)
    indices = np.arange(len(words))
    expected = [match.span() for text in texts for match in re.finditer(r"\w+", text)]
    assert list(zip(*words.spans(indices, indices))) == expected


def test_slices_cover_all_values_and_exceed_size_limit_by_at_most_one_value():
    texts = pa.array(["a" * size for size in (0, 3, 50, 1, 0, 9, 9, 9, 0)])
    chunks = [texts[chunk].to_pylist() for chunk in iter_slices(texts, 10)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(sum(map(len, chunk[1:])) < 10 for chunk in chunks)
    assert list(iter_slices(texts[:0])) == []


def test_filter_on_added_column_does_not_evaluate_udf_twice(spark):
    def compute_lengths(batches):
        return ([[len(text) for text in texts.to_pylist()]] for texts in batches)

    df = add_batch_columns(
        documents(spark, ["a", None, "abc"]),
        sanitize_text("text"),
        "n int",
        compute_lengths,
    )
    df = df.filter("n > 1")
    assert sort_rows(df) == [{"doc_id": 2, "text": "abc", "n": 3}]
    assert (
        df._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython")
        == 1
    )


def test_replaces_invalid_utf8_before_transfer_to_python(spark):
    # The byte sequence is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(expr("string(X'61FF62') AS text"))
    assert (
        invalid_df.select(sanitize_text("text")).first()[0]
        == "a\N{REPLACEMENT CHARACTER}b"
    )


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000)
    expected = df.orderBy(xxhash64("id")).limit(100).collect()
    assert sample_by_hash(df.repartition(7), 100, "id").collect() == expected
    assert sample_by_hash(df, 6000, "id").count() == 5000


def test_holds_out_quarter_of_rows_by_crc32(spark):
    flags = dict(spark.range(50).select("id", held_out("id")).collect())
    assert flags == {key: zlib.crc32(str(key).encode()) % 4 == 2 for key in range(50)}
