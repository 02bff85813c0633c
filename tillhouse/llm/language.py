"""Span-level language identification.

A word's script determines its candidate languages. Character n-grams then score the word under
each candidate, and the Viterbi algorithm finds the highest-scoring label sequence, with a penalty
for every language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.llm.batches import (
    add_batch_columns,
    frugal,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
    sanitize_text,
)
from tillhouse.llm.words import ALPHABETIC, GOLDEN_RATIO_64, Words, normalize_texts

UNDETERMINED = "und"

# Unicode blocks by script. Letters outside these ranges map to OTHER_SCRIPT. A mixed-script word
# takes the script listed last, so Han mixed with Kana is treated as Japanese.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFB00, 0xFB06)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Ethiopic": ((0x1200, 0x139F),),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
}
NO_LETTER, OTHER_SCRIPT = 0, 1
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2

MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 17
NUM_NGRAM_BUCKETS = 1 << NGRAM_HASH_BITS
# Cap on one word's evidence against a language, in nats, so names and loanwords don't split a span.
WORD_EVIDENCE = 6.0
# The Viterbi recursion is vectorized across texts, so larger slices need fewer steps overall.
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities and scripts per language, ordered by descending frequency."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    uses_script: np.ndarray


def fit_languages(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    min_script_share: float = 0.02,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model from hashed character n-gram and script counts of rows with a non-null ``lang``.

    A language is a candidate for each script used by at least ``min_script_share`` of its words.
    Counts are pre-aggregated per partition, and the model has a fixed size per language. More than
    ``max_languages`` labels raise ``ValueError``. Labels whose texts have no letters are skipped.
    """
    labelled = docs.select(
        col(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    labelled = labelled.where(col("lang").isNotNull())
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"{lang} has more than {max_languages} values")
    partial_counts = labelled.mapInArrow(
        frugal(_count_features), "lang string, feature long, n double"
    )
    totals = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    labels = totals["lang"].combine_chunks().dictionary_encode()
    languages = labels.dictionary.to_pylist()
    counts = np.zeros((len(languages), NUM_NGRAM_BUCKETS + NUM_SCRIPTS))
    counts[labels.indices.to_numpy(), totals["feature"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    counts[:, NUM_NGRAM_BUCKETS + NO_LETTER] = 0
    word_counts = counts[:, NUM_NGRAM_BUCKETS:].sum(axis=1)
    order = sorted(
        np.flatnonzero(word_counts), key=lambda row: (-word_counts[row], languages[row])
    )
    ngram_counts = counts[order, :NUM_NGRAM_BUCKETS]
    script_counts = counts[order, NUM_NGRAM_BUCKETS:]
    ngram_probs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    # Smooth with the cross-language mean so unseen n-grams don't favour low-resource languages.
    smoothed_probs = (
        0.99 * ngram_probs + 0.01 * ngram_probs.sum(axis=0) / max(len(order), 1) + 1e-12
    )
    return LanguageModel(
        tuple(languages[row] for row in order),
        np.log(smoothed_probs).astype(np.float32),
        script_counts >= min_script_share * word_counts[order, None],
    )


def label_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    text: str = "text",
) -> DataFrame:
    """Add ``spans``, ``lang_pred`` (the dominant language) and ``score`` (its share of letters).

    Each span has a ``lang`` and ``start`` and ``end`` offsets in code points. ``switch_penalty`` is
    the cost of a language switch, in nats. Words in a script that no language uses form ``und``
    spans. Ties go to the language with more training words, so a text written entirely in such a
    script is assigned the most frequent language with score 0.

    Null texts and texts without letters are ``und``, with score 0 and no spans. If the model has no
    languages, all texts are ``und``. Rows are labelled independently and without truncation, so
    duplicate rows give duplicate results. Existing columns pass through, except that any with an
    output column's name are replaced.
    """
    schema = "lang_pred string, score double, spans array<struct<lang:string,start:long,end:long>>"

    def label_batches(batches: Iterator[pa.Array]):
        script_table = _script_table()
        return (
            _detect_languages(texts, model, script_table, switch_penalty)
            for texts in batches
        )

    slice_bytes = SLICE_BYTES // max(len(model.languages) // 4, 1)
    return add_batch_columns(
        docs, sanitize_text(text), schema, label_batches, slice_bytes
    )


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Decode the best state for each word from ``scores[state, word]`` of concatenated sequences.

    Each step is vectorized across all sequences. A path switches state only if that is strictly
    better, with ties between target states going to the lowest index.
    """
    sequence_offsets = lengths_to_offsets(lengths)
    active_counts = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    step_offsets = lengths_to_offsets(active_counts)
    # Rank by descending length so the active sequences occupy the first columns of each step.
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    columns = step_offsets[concat_ranges(np.zeros_like(lengths), lengths)] + np.repeat(
        ranks, lengths
    )
    relative_scores = np.empty_like(scores)
    relative_scores[:, columns] = scores
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, num_active in zip(step_offsets.tolist(), active_counts.tolist()):
        current = relative_scores[:, start : start + num_active]
        current += np.maximum(previous[:, :num_active], -switch_penalty)
        current -= np.maximum.reduce(current)
        previous = current
    return _backtrack(relative_scores[:, columns], sequence_offsets, switch_penalty)


def _backtrack(
    relative_scores: np.ndarray, sequence_offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Backtrack each best path one span at a time, using scores relative to the best state."""
    states = np.zeros(relative_scores.shape[1], np.int64)
    switch_points = [
        np.append(-1, np.flatnonzero(row < -switch_penalty)) for row in relative_scores
    ]
    for sequence_start, end in zip(
        sequence_offsets.tolist(), sequence_offsets[1:].tolist()
    ):
        while end > sequence_start:
            state = relative_scores[:, end - 1].argmax()
            start = max(
                sequence_start,
                switch_points[state][switch_points[state].searchsorted(end) - 1] + 1,
            )
            states[start:end] = state
            end = start
    return states


def _script_table() -> np.ndarray:
    """Build a lookup table from code point to script id."""
    table = np.full(0x110000, OTHER_SCRIPT, np.uint8)
    for script, blocks in enumerate(SCRIPT_RANGES.values(), OTHER_SCRIPT + 1):
        for first, last in blocks:
            table[first : last + 1] = script
    table[~np.char.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))] = NO_LETTER
    return table


class _Vocabulary:
    """The distinct words in a batch of texts, with their scripts, letter counts and n-grams."""

    def __init__(self, words: Words, script_table: np.ndarray):
        self.entries, unique_hashes = pd.factorize(words.hashes())
        representative_indices = np.empty(len(unique_hashes), np.int64)
        representative_indices[self.entries] = np.arange(len(words))
        self.points = np.frombuffer(
            words.spelled(representative_indices).encode("utf-32-le"), "<u4"
        )
        self.sizes = np.diff(np.flatnonzero(self.points == ord(" ")), prepend=-1)
        self.starts = lengths_to_offsets(self.sizes)[:-1]
        char_scripts = script_table[self.points]
        self.scripts = np.maximum.reduceat(char_scripts, self.starts)
        self.letters = np.add.reduceat(
            char_scripts != NO_LETTER, self.starts, dtype=np.int64
        )

    def grams(self) -> Iterator[np.ndarray]:
        """For each n from 1, yield the hashed n-grams ending at each character or trailing space."""
        code_points = self.points.astype(np.uint64)
        prefix_hashes = np.zeros_like(code_points)
        for length in range(1, MAX_NGRAM_LENGTH + 1):
            hashes = (prefix_hashes + code_points) * GOLDEN_RATIO_64
            yield (hashes >> np.uint64(64 - NGRAM_HASH_BITS)).astype(np.int64)
            prefix_hashes = np.roll(hashes, 1)
            prefix_hashes[self.starts] = length << 32

    def scores(self, model: LanguageModel) -> np.ndarray:
        """Return the language-by-word score matrix, with a final row for ``und``."""
        word_scores = np.zeros((len(model.languages) + 1, len(self.starts)), np.float32)
        ngrams = list(self.grams())
        for row, log_probs in zip(word_scores, model.gram_scores):
            row += (
                np.add.reduceat(
                    sum(log_probs[buckets] for buckets in ngrams), self.starts
                )
                / MAX_NGRAM_LENGTH
            )
        candidates = np.vstack([model.uses_script, ~model.uses_script.any(axis=0)])
        candidates[:, NO_LETTER] = True
        allowed = candidates[:, self.scripts]
        word_scores *= self.scripts != NO_LETTER
        word_scores -= np.where(allowed, word_scores, -np.inf).max(axis=0)
        return np.where(allowed, np.maximum(word_scores, -WORD_EVIDENCE), -np.inf)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    script_table = _script_table()
    counts = defaultdict(lambda: np.zeros(NUM_NGRAM_BUCKETS + NUM_SCRIPTS))
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for row_slice in iter_slices(texts, SLICE_BYTES):
                vocabulary = _Vocabulary(
                    Words(normalize_texts(texts[row_slice]), ALPHABETIC), script_table
                )
                word_counts = np.bincount(vocabulary.entries)
                for ngrams in vocabulary.grams():
                    counts[lang][:NUM_NGRAM_BUCKETS] += np.bincount(
                        ngrams, word_counts.repeat(vocabulary.sizes), NUM_NGRAM_BUCKETS
                    )
                counts[lang][NUM_NGRAM_BUCKETS:] += np.bincount(
                    vocabulary.scripts, word_counts, NUM_SCRIPTS
                )
    for lang, row in counts.items():
        feature_ids = np.flatnonzero(row)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(feature_ids)),
                "feature": feature_ids,
                "n": row[feature_ids],
            }
        )


def _detect_languages(
    texts: pa.Array,
    model: LanguageModel,
    script_table: np.ndarray,
    switch_penalty: float,
):
    words = Words(normalize_texts(texts), ALPHABETIC)
    vocabulary = _Vocabulary(words, script_table)
    word_indices = np.flatnonzero((vocabulary.letters > 0)[vocabulary.entries])
    vocab_ids = vocabulary.entries[word_indices]
    text_indices = words.owners()[word_indices]
    lengths = np.bincount(text_indices, minlength=len(texts))
    states = viterbi(
        vocabulary.scores(model).take(vocab_ids, axis=1), lengths, switch_penalty
    )

    languages = pa.array([*model.languages, UNDETERMINED])
    text_lang_keys = text_indices * len(languages) + states
    letter_counts = np.bincount(
        text_lang_keys, vocabulary.letters[vocab_ids], len(texts) * len(languages)
    )
    letter_counts = letter_counts.reshape(len(texts), len(languages))
    letter_shares = letter_counts / np.maximum(
        letter_counts.sum(axis=1, keepdims=True), 1
    )
    letter_shares[:, -1] = 0
    predicted_ids = np.where(
        lengths > 0, letter_shares.argmax(axis=1), len(languages) - 1
    )

    span_starts = np.flatnonzero(np.diff(text_lang_keys, prepend=-1))
    span_ends = np.flatnonzero(np.diff(text_lang_keys, append=-1))
    columns = [
        languages.take(states[span_starts]),
        *words.spans(word_indices[span_starts], word_indices[span_ends]),
    ]
    spans = pa.StructArray.from_arrays(columns, ["lang", "start", "end"])
    span_counts = np.bincount(text_indices[span_starts], minlength=len(texts))
    return (
        languages.take(predicted_ids),
        letter_shares.max(axis=1),
        build_list_array(span_counts, spans),
    )
