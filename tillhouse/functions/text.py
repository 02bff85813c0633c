"""Text expressions. Trimming removes spaces only, and blank means null or empty once trimmed."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    pandas_udf,
    substr,
    substring,
    trim,
    upper,
    when,
)


def trim_to_empty(text: Column | str) -> Column:
    """Trim the text and replace null with an empty string so that it can be used as a join key."""
    return coalesce(trim(text), lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return trim_to_empty(text) == ""


def is_white_space(text: Column | str) -> Column:
    """Check whether the text is null, empty or only ASCII whitespace."""
    return ~coalesce(text, lit("")).rlike(r"\S")


def fill_blank(text: Column | str, default: Column) -> Column:
    """Return the trimmed text, or the default where it is blank."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed).otherwise(default)


def capitalize(text: Column | str) -> Column:
    """Trim, then uppercase the first character and lowercase the rest, e.g. "New york"."""
    trimmed = trim(text)
    return concat(upper(substring(trimmed, 1, 1)), lower(substr(trimmed, lit(2))))


def fold(text: Column | str) -> Column:
    """Build a case- and accent-insensitive key: apply NFD, strip combining marks and lowercase.

    Spark has no Unicode normalization, and its accent-insensitive collations also equate letters
    that do not decompose, so this uses a pandas UDF. Apply it to labels or dimensions, not facts.
    """

    def fold_label(label: str) -> str:
        decomposed = unicodedata.normalize("NFD", label)
        return "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        ).lower()

    @pandas_udf("string")
    def fold_labels(labels: pd.Series) -> pd.Series:
        folded_by_label = {
            label: fold_label(label) for label in labels.dropna().unique()
        }
        return labels.map(folded_by_label.get)

    return fold_labels(text)
