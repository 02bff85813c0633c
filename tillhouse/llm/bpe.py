"""Encode a text column into BPE token ids and decode token ids back into text.

Each task runs one streaming encoder or decoder over its rows in bounded chunks, with no shuffle.
All three transforms treat null as empty, never truncate their input and preserve duplicate rows.
Other columns pass through unchanged, except that existing columns with the same names as the output
columns are overwritten.
"""

import os
from array import array
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, col

from tillhouse.llm.batches import add_batch_columns, build_list_array, sanitize_text
from tillhouse.llm.bpe_stream import (
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
    load_vocabulary,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
# Maximum number of characters or token ids per encoder or decoder call.
CHUNK_SIZE = 1 << 14


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-token byte-level vocabulary. The directory defaults to ``TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return load_vocabulary(os.path.join(tokenizer_dir, TOKENIZER_FILE))


def encode(df: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Add a ``token_ids`` column. Special tokens in the text are encoded, but none are inserted."""

    def encode_batches(batches: Iterator[pa.Array]):
        encoder = StreamEncoder(vocabulary)
        return ([_encode_batch(encoder, texts)] for texts in batches)

    return add_batch_columns(
        df, sanitize_text(text_col), "token_ids array<int>", encode_batches
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""

    def decode_batches(batches: Iterator[pa.Array]):
        decoder = StreamDecoder(vocabulary)
        return ([_decode_batch(decoder, sequences)] for sequences in batches)

    non_null_ids = array_compact(coalesce(col(ids_col).cast("array<long>"), F.array()))
    return add_batch_columns(df, non_null_ids, "decoded string", decode_batches)


def encode_and_decode(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` columns using one Python worker instead of two."""

    def round_trip(batches: Iterator[pa.Array]):
        encoder = StreamEncoder(vocabulary)
        decoder = StreamDecoder(vocabulary)
        for texts in batches:
            sequences = _encode_batch(encoder, texts)
            yield sequences, _decode_batch(decoder, sequences)

    return add_batch_columns(
        df, sanitize_text(text_col), "token_ids array<int>, decoded string", round_trip
    )


def _iter_chunks(sequence: Sequence) -> Iterator[tuple[Sequence, bool]]:
    """Yield ``(chunk, is_final)`` pairs with at most ``CHUNK_SIZE`` elements per chunk."""
    for start in range(0, len(sequence), CHUNK_SIZE):
        yield sequence[start : start + CHUNK_SIZE], start + CHUNK_SIZE >= len(sequence)


def _encode_batch(encoder: StreamEncoder, texts: pa.Array) -> pa.ListArray:
    ids, offsets = array("i"), [0]
    for text in texts.to_pylist():
        for chunk, is_final in _iter_chunks(text):
            ids += encoder.feed(chunk, is_final)
        offsets.append(len(ids))
    return build_list_array(np.diff(offsets), np.array(ids, np.int32))


def _decode_batch(decoder: StreamDecoder, sequences: pa.ListArray) -> list[str]:
    ids = sequences.values.to_numpy()
    return [
        "".join(
            decoder.feed(chunk, is_final)
            for chunk, is_final in _iter_chunks(ids[start:end])
        )
        for start, end in pairwise(sequences.offsets.to_pylist())
    ]
