"""Helpers for building small test corpora. All languages, words and texts are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": "ka lo mi nu ta se ri po".split(),
    "bb": "sch ver ung ich ein ach st ß".split(),
    "cc": "eau oux qué ail ç ème ier oi".split(),
    "dd": "да не ко ми ру ло ст ва".split(),
}


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    """Generate ``count`` random words in the given language."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(rng: random.Random, count: int, lang: str = "aa") -> str:
    """Generate random sentences with ``count`` words in total."""
    tokens = words(rng, count, lang)
    punctuated = [word + rng.choices(("", ",", "."), (12, 1, 1))[0] for word in tokens]
    return " ".join(punctuated).rstrip(",.").capitalize() + "."


def table(spark: SparkSession, rows: Sequence[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, list(enumerate(texts)), "doc_id long, text string").coalesce(2)


def sort_rows(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    """Collect rows as dicts sorted by ``sort_key``, with nulls last."""
    return df.toArrow().sort_by(sort_key).to_pylist()


def edit_distance(pattern: Sequence, text: Sequence, anywhere: bool = False) -> int:
    """Compute Levenshtein distance by dynamic programming; ``anywhere`` matches any substring."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(
    rng: random.Random, symbols: Sequence, n_edits: int, alphabet: Sequence
) -> list:
    """Return a copy with ``n_edits`` random insertions, deletions or substitutions."""
    edited = list(symbols)
    for _ in range(n_edits):
        position = rng.randrange(len(edited))
        n_deleted, n_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        edited[position : position + n_deleted] = rng.choices(alphabet, k=n_inserted)
    return edited
