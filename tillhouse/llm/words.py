"""Vectorized tokenization of text batches into arrays of word offsets and hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import lengths_to_offsets, concat_ranges

# Lookup tables marking which byte values are part of a word. All non-ASCII bytes are included.
NON_BLANK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
ALPHABETIC = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase and replace non-ASCII punctuation with spaces, preserving character offsets."""
    return pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full sliding window of ``ngram_size`` consecutive words."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return ngram_hashes


class Words:
    """Non-null texts tokenized into maximal runs of ``word_bytes``, indexed across the batch.

    ``starts`` and ``ends`` are offsets into ``data``, the concatenated bytes with a space after
    each text. Text ``i`` begins at ``text_starts[i]`` and has ``counts[i]`` words, starting at word
    index ``firsts[i]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Pad the buffer so that hashing can read eight bytes from any offset.
        joined = b" ".join([*encoded, b" " * 8])
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(b"\0" + joined.translate(word_bytes), bool))
        )
        self.data = np.frombuffer(joined, np.uint8)
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(self._read(self.starts, lengths))
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        chunk_indices = concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        chunks = self._read(
            self.starts[word_indices] + 8 * chunk_indices,
            lengths[word_indices] - 8 * chunk_indices,
        )
        chunks = mix64(
            mix64(chunks) + chunk_indices.astype(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_words] += np.add.reduceat(
            chunks, lengths_to_offsets(extra_chunks)[:-1]
        )
        return mix64(hashes)

    def stem_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and ``length``-byte prefix hashes (max 8) of words at least that long."""
        indices = np.flatnonzero(self.ends - self.starts >= length)
        return indices, mix64(self._read(self.starts[indices], length))

    def spelled(self, indices: np.ndarray | slice) -> str:
        """Decode the selected words into one string, with a space after each word."""
        lengths = self.ends[indices] - self.starts[indices] + 1
        buffer = self.data[concat_ranges(self.starts[indices], lengths)]
        buffer[np.cumsum(lengths) - 1] = ord(" ")
        return buffer.tobytes().decode()

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word range's start and exclusive end as code point offsets into its text."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_start = self.text_starts[
            np.searchsorted(self.firsts, first, side="right") - 1
        ]
        byte_offsets = np.stack([text_start, self.starts[first], self.ends[last]])
        text_start, start, end = byte_offsets - np.searchsorted(
            continuations, byte_offsets
        )
        return start - text_start, end - text_start

    def _read(self, offsets: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each offset as a little-endian uint64."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return windows[offsets] & _PREFIX_MASKS[np.minimum(lengths, 8)]
