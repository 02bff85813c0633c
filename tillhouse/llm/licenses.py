"""Licence notice detection that tolerates misspellings and OCR errors.

A phrase that allows k edits is split into k + 1 seeds, so any match must contain at least one seed
unchanged. An exact Aho-Corasick search for all seeds locates the candidates, and bounded-error
fuzzy matching verifies only a small window around each.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tillhouse.llm.batches import add_batch_columns, sanitize_text
from tillhouse.llm.words import ALPHANUMERIC, Words

# Phrase-to-label mappings. CORE_NOTICES covers the four most common licences; NOTICES extends it.
CORE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = CORE_NOTICES | {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

NOTICE_SCHEMA = """
    n_words long,
    notices array<struct<
        label: string, phrase: string, edits: int, first_word: long, start: long, end: long
    >>
"""
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_notices(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    chars_per_edit: int = 10,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``notices``, the matches of the given phrases in text order.

    Texts and phrases are normalized to words joined by single spaces: A to Z are lower-cased, and
    non-alphanumeric ASCII characters separate words. A match covers whole words and allows one
    character edit per ``chars_per_edit`` characters of the phrase. It reports the minimum number of
    ``edits``, the zero-based ``first_word`` index, and ``start`` and ``end`` offsets in code points
    of the original text. All exact matches are reported; a fuzzy match is dropped if it overlaps a
    better match of the same phrase.

    Rows are scanned independently and without truncation, so duplicate rows give duplicate results
    and empty input gives an empty result. Null or empty text has no words and no notices. Existing
    columns pass through, except that any with an output column's name are replaced.
    """
    if chars_per_edit < 2:
        raise ValueError("chars_per_edit must be at least 2")
    phrase_words = Words(
        pc.ascii_lower(pa.array(list(notices), pa.string())), ALPHANUMERIC
    )
    phrases = [
        phrase_words.spelled(slice(*bounds)).rstrip(" ")
        for bounds in pairwise(phrase_words.firsts)
    ]
    if not phrases or not all(phrases):
        raise ValueError("give at least one notice, and at least one word in each")
    labels = dict(zip(phrases, notices.values()))

    def scan_batches(batches: Iterator[pa.Array]):
        matcher = _PhraseMatcher(labels, chars_per_edit)
        return (matcher.scan(texts) for texts in batches)

    return add_batch_columns(docs, sanitize_text(text), NOTICE_SCHEMA, scan_batches)


class _PhraseMatcher:
    """Fuzzy phrase matcher using exact seed search followed by regex verification."""

    def __init__(self, labels: Mapping[str, str], chars_per_edit: int):
        self.labels = labels
        self.patterns = {}
        seed_index = defaultdict(list)
        for phrase in labels:
            num_seeds = len(phrase) // chars_per_edit + 1
            self.patterns[phrase] = [
                regex.compile(f" (?:{regex.escape(phrase)}){{e<={edits}}} ")
                for edits in range(num_seeds)
            ]
            for start, end in pairwise(
                len(phrase) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seed_index[phrase[start:end]].append((phrase, end))
        self.seeds = ahocorasick.Automaton()
        for seed, occurrences in seed_index.items():
            self.seeds.add_word(seed, occurrences)
        self.seeds.make_automaton()
        # Prefilter raw text on the same seeds to avoid building normalized strings for non-matches.
        self.any_seed = "|".join(
            seed.strip(" ").replace(" ", _SEPARATORS) for seed in seed_index
        )

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """Return the word count and matched notices for each text."""
        lowercased = pc.ascii_lower(texts)
        words = Words(lowercased, ALPHANUMERIC)
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(lowercased, self.any_seed)
        )
        notices = [[] for _ in range(len(texts))]
        word_ranges = []
        for row in candidate_rows.to_pylist():
            word_offset = words.firsts[row]
            normalized_text = " " + words.spelled(
                slice(word_offset, words.firsts[row + 1])
            )
            for first, last, phrase, edits in self._matches(normalized_text):
                label = self.labels[phrase]
                notices[row].append(
                    dict(label=label, phrase=phrase, edits=edits, first_word=first)
                )
                word_ranges.append((word_offset + first, word_offset + last))
        starts, ends = words.spans(*np.array(word_ranges, np.int64).reshape(-1, 2).T)
        for notice, start, end in zip(
            (match for row in notices for match in row), starts, ends
        ):
            notice.update(start=start, end=end)
        return words.counts, notices

    def _matches(self, normalized_text: str) -> list[tuple[int, int, str, int]]:
        """Return (first word, last word, phrase, edits) for each match in space-padded text."""
        candidates = {
            (phrase, position - seed_end)
            for position, occurrences in self.seeds.iter(normalized_text)
            for phrase, seed_end in occurrences
        }
        verified = {
            self._verify(normalized_text, *candidate) for candidate in candidates
        } - {None}
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized_text.encode("utf-32-le"), "<u4") == ord(" ")
        )
        matches, matched_words = [], set()
        for edits, start, end, phrase in sorted(verified):
            start_word, end_word = np.searchsorted(
                space_offsets, [start, end - 1]
            ).tolist()
            candidate_words = {(phrase, word) for word in range(start_word, end_word)}
            if edits == 0 or matched_words.isdisjoint(candidate_words):
                matches.append((start_word, end_word - 1, phrase, edits))
                matched_words |= candidate_words
        return sorted(matches)

    def _verify(
        self, normalized_text: str, phrase: str, offset: int
    ) -> tuple[int, int, int, str] | None:
        """Return the match with the fewest edits whose leading space is near ``offset``, if any."""
        for edits, pattern in enumerate(self.patterns[phrase]):
            match = pattern.search(
                normalized_text,
                max(offset - edits, 0),
                offset + len(phrase) + 2 + edits,
            )
            if match:
                return sum(match.fuzzy_counts), *match.span(), phrase
        return None
