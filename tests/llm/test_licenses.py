"""Tests for license notice detection against a brute-force n-gram search."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.samples import (
    documents,
    edit_distance,
    apply_random_edits,
    sort_rows,
    prose,
    table,
)
from tillhouse.llm import queries
from tillhouse.llm.licenses import CORE_NOTICES, find_notices


def split_words(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def find_closest_matches(text: str, chars_per_edit: int) -> dict[str, int]:
    words = split_words(text)
    ngrams = {
        " ".join(words[i : i + size])
        for i in range(len(words))
        for size in range(1, 10)
    }
    matches = {}
    for phrase in CORE_NOTICES:
        max_edits = len(phrase) // chars_per_edit
        distances = [
            edit_distance(phrase, ngram)
            for ngram in ngrams
            if abs(len(ngram) - len(phrase)) <= max_edits
        ]
        if distances and min(distances) <= max_edits:
            matches[phrase] = min(distances)
    return matches


def test_finds_all_notices_within_edit_limit_with_minimum_distance(spark):
    rng = random.Random(0)
    # Embed deliberately misspelled notices in synthetic text.
    misspelled = [
        "".join(
            apply_random_edits(
                rng, rng.choice(list(CORE_NOTICES)), rng.randrange(5), "aceÉ -"
            )
        )
        for _ in range(400)
    ]
    texts = [
        f"{prose(rng, 3, 'cc')} {notice.title()} {prose(rng, 3)}"
        for notice in misspelled
    ]
    for row in sort_rows(
        find_notices(documents(spark, texts), CORE_NOTICES, chars_per_edit=6)
    ):
        sorted_notices = sorted(row["notices"], key=lambda notice: -notice["edits"])
        assert {
            match["phrase"]: match["edits"] for match in sorted_notices
        } == find_closest_matches(row["text"], 6)
        for notice in sorted_notices:
            matched_text = " ".join(
                split_words(row["text"][notice["start"] : notice["end"]])
            )
            assert edit_distance(notice["phrase"], matched_text) == notice["edits"]
            assert notice["first_word"] == len(
                split_words(row["text"][: notice["start"]])
            )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000 + "cc by " * 3000
    rows = [
        (0, None, 1),
        (1, "", 1),
        (2, "CC-BY", 1),
        (2, "CC-BY", 1),
        (None, long_text, None),
    ]
    docs = table(spark, rows, "doc_id long, text string, notices int")
    actual = [
        (row["n_words"], len(row["notices"])) for row in sort_rows(find_notices(docs))
    ]
    assert actual == [(0, 0), (0, 0), (2, 1), (2, 1), (206_000, 3000)]
    assert find_notices(docs.limit(0)).collect() == []


def test_query_distinguishes_exact_core_phrases_from_other_notices(spark, tmp_path):
    texts = [
        "Under the MIT\nLicense, or CC BY-NC; cc_by.",
        "The Apache Licence applies.",
        "Submit licenses. Ácc by no means.",
        None,
    ]
    columns = {
        "doc_id": range(4),
        "text": texts,
        "lang": ["en"] * 4,
        "source": ["test"] * 4,
    }
    pq.write_table(
        pa.table(columns | {"n_chars": [0] * 4}), tmp_path / "documents.parquet"
    )
    assert sorted(
        queries.license_notices(spark, str(tmp_path)).drop("notices").collect()
    ) == [
        (0, 10, 3, 2, 8, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
        (1, 4, 0, None, None, "", "apache", 1 - 1 / 14),
        (2, 6, 0, None, None, "", "", 0.0),
        (3, 0, 0, None, None, "", "", 0.0),
    ]
