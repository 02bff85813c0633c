"""Streaming encoder and decoder for byte-level BPE.

Splitting a text only affects tokens near the chunk boundary: each merge can propagate a change one
token to the left, and only if an earlier merge has already propagated it that far. The longest such
chain in the merge list bounds the lookahead (based on Berglund and van der Merwe, 2023). Tokens
further than that from the end of the input read so far are final, so the encoder's memory usage is
independent of both text length and word length.
"""

import codecs
import json
import re
from array import array
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Byte-level pre-tokenizer regex that splits text into pieces (L: letters, N: numbers, S: whitespace).
PRETOKENIZER_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Bytes stored unescaped in a vocabulary file. The rest map to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

MAX_CACHED_PIECES = 400_000
MAX_CACHED_PIECE_BYTES = 48
_ID_BITS = 24
_ID_MASK = (1 << _ID_BITS) - 1
_NO_MERGE = 1 << 2 * _ID_BITS


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer data, including token bytes by id and (left, right, merged) id rows by rank."""

    tokens: pa.Array
    byte_ids: list[int]
    merges: np.ndarray
    special_ids: dict[str, int]
    lookahead: int
    basic_plane_pieces: str
    pieces: str


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_tokenizer_spec(spec)
    escaped_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    unescape = {0x100 + index: byte for index, byte in enumerate(escaped_bytes)}
    ids = spec["model"]["vocab"]
    tokens = {
        token_id: token.translate(unescape).encode("latin-1")
        for token, token_id in ids.items()
    }
    byte_ids = {
        data[0]: token_id for token_id, data in tokens.items() if len(data) == 1
    }
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    ]
    special_ids = {added["content"]: added["id"] for added in spec["added_tokens"]}
    tokens |= {token_id: content.encode() for content, token_id in special_ids.items()}
    return Vocabulary(
        pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.binary(),
        ),
        [byte_ids[byte] for byte in range(256)],
        np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int32,
        ),
        special_ids,
        compute_required_lookahead(pairs),
        _build_pretokenizer_pattern(0x10000),
        _build_pretokenizer_pattern(0x110000),
    )


def compute_required_lookahead(merges: list[tuple[str, str]]) -> int:
    """Return how many trailing symbols may be tokenized differently when more input arrives.

    A merge (left, right) propagates a change across ``left`` if earlier merges have propagated it
    to the start of ``right``, i.e. across ``right`` or a prefix token that ``right`` was built
    from. The bound requires every token to be created exactly once, before it is used.
    """
    lookahead, left_child = {}, {}
    for left, right in merges:
        if left + right in left_child or any(
            p[1:] and p not in left_child for p in (left, right)
        ):
            raise ValueError(
                f"merge {left!r} {right!r} repeats a token or precedes its parts"
            )
        distance, prefix = 0, right
        while prefix:
            distance = max(distance, lookahead.get(prefix, 0))
            prefix = left_child.get(prefix)
        lookahead[left] = max(lookahead.get(left, 0), distance + len(left))
        left_child[left + right] = left
    return max(lookahead.values(), default=0)


class StreamEncoder:
    """Incremental BPE encoder whose output is independent of chunk boundaries."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._window = 2 * vocabulary.lookahead + 1
        self._token_bytes = pc.binary_length(vocabulary.tokens).to_pylist()
        # _rules[left][right] packs the merge rank and merged id into one integer that sorts by rank.
        self._rules = [{} for _ in range(len(vocabulary.tokens))]
        for rank, (left, right, merged) in enumerate(vocabulary.merges.tolist()):
            self._rules[left][right] = rank << _ID_BITS | merged
        self._byte_rules = [
            [self._rules[left].get(right, _NO_MERGE) for right in vocabulary.byte_ids]
            for left in vocabulary.byte_ids
        ]
        self._split_basic_plane = re.compile(vocabulary.basic_plane_pieces).findall
        self._split_any = re.compile(vocabulary.pieces).findall
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._special_chars = max(map(len, special_tokens), default=1)
        self._cache: dict[str, bytes] = {}
        # Buffered input: the pending bytes of an incomplete piece, and the text that follows them.
        self._carry, self._held = b"", ""

    @property
    def buffered(self) -> int:
        """Number of bytes read but not yet emitted as tokens."""
        return len(self._carry) + len(self._held.encode())

    def feed(self, chunk: str, final: bool = False) -> array:
        """Return ids that later input cannot change. ``final`` flushes and resets the encoder."""
        text = self._held + chunk
        ids = array("i")
        position = 0
        safe_end = len(text) if final else len(text) - self._special_chars + 1
        for match in self._special.finditer(text):
            if match.start() >= safe_end:
                break
            self._settle(text[position : match.start()], True, ids)
            ids.append(self._vocabulary.special_ids[match[0]])
            position = match.end()
        safe_end = max(safe_end, position)
        self._held = self._settle(text[position:safe_end], final, ids) + text[safe_end:]
        return ids

    def _settle(self, text: str, final: bool, ids: array) -> str:
        """Append the stable ids for text with no special tokens and return the pending suffix."""
        # Regex character classes use bitmaps within the BMP, but slow range lists outside it.
        is_bmp = len(text.encode("utf-16-le")) == 2 * len(text)
        pieces = self._split_basic_plane(text) if is_bmp else self._split_any(text)
        tail = "" if final or not pieces else pieces.pop()
        if len(tail) == 1 and pieces[-1:] == ["'"]:
            tail = pieces.pop() + tail
        if pieces and self._carry:
            ids.extend(self._whole(self._carry + pieces.pop(0).encode()))
            self._carry = b""
        get_cached = self._cache.get
        ids.frombytes(
            b"".join([get_cached(piece) or self._remember(piece) for piece in pieces])
        )
        # A long piece has one character class, so matching can resume from its last two characters.
        if len(tail) > 3:
            self._carry = self._advance(self._carry + tail[:-2].encode(), ids)
            return tail[-2:]
        return tail

    def _remember(self, piece: str) -> bytes:
        data = piece.encode()
        if len(data) > MAX_CACHED_PIECE_BYTES:
            return self._whole(data).tobytes()
        if len(self._cache) >= MAX_CACHED_PIECES:
            self._cache.clear()
        ids = self._cache[piece] = array("i", self._merge(data)).tobytes()
        return ids

    def _whole(self, piece: bytes) -> array:
        ids = array("i")
        ids.extend(self._merge_window(self._advance(piece, ids)))
        return ids

    def _advance(self, data: bytes, ids: array) -> bytes:
        """Encode with a sliding window, append the stable ids and return the remaining bytes."""
        position = 0
        while len(data) - position > self._window:
            end = position + self._window
            for token_id in self._merge_window(data[position:end]):
                if position >= end - self._vocabulary.lookahead:
                    break
                ids.append(token_id)
                position += self._token_bytes[token_id]
        return data[position:]

    def _merge(self, data: bytes) -> list[int]:
        """Apply merges to a short piece in rank order, leftmost first."""
        pair_rules = self._rules
        byte_rules = self._byte_rules
        rules = [byte_rules[left][right] for left, right in pairwise(data)]
        symbols = list(map(self._vocabulary.byte_ids.__getitem__, data))
        while rules and (best_rule := min(rules)) != _NO_MERGE:
            pos = rules.index(best_rule)
            merged = symbols[pos] = best_rule & _ID_MASK
            del symbols[pos + 1], rules[pos]
            if pos:
                rules[pos - 1] = pair_rules[symbols[pos - 1]].get(merged, _NO_MERGE)
            if pos < len(rules):
                rules[pos] = pair_rules[merged].get(symbols[pos + 1], _NO_MERGE)
        return symbols

    def _merge_window(self, data: bytes) -> list[int]:
        """Like :meth:`_merge`, but use a heap and a linked list for speed on longer input."""
        pair_rules = self._rules
        byte_rules = self._byte_rules
        size = len(data)
        rules = [
            *(byte_rules[left][right] for left, right in pairwise(data)),
            _NO_MERGE,
        ]
        symbols = [*map(self._vocabulary.byte_ids.__getitem__, data), None]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = [
            rule * size + pos for pos, rule in enumerate(rules) if rule != _NO_MERGE
        ]
        heapify(heap)
        while heap:
            rule, pos = divmod(heappop(heap), size)
            if rules[pos] != rule:
                continue
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos], rules[right_pos] = (
                rule & _ID_MASK,
                None,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for left in (prev_pos[pos], pos) if pos else (pos,):
                rule = rules[left] = pair_rules[symbols[left]].get(
                    symbols[next_pos[left]], _NO_MERGE
                )
                if rule != _NO_MERGE:
                    heappush(heap, rule * size + left)
        return [symbol for symbol in symbols if symbol is not None]


class StreamDecoder:
    """Incremental BPE decoder whose output is independent of chunk boundaries.

    Buffers up to three bytes of an incomplete UTF-8 character. Invalid byte sequences are replaced
    with U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = vocabulary.tokens
        self._incomplete = b""

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Return the characters completed by ``ids``. ``final`` flushes and resets the decoder."""
        ids = np.asarray(ids, np.int64)
        tokens = self._tokens.take(ids[(ids >= 0) & (ids < len(self._tokens))])
        data = (
            self._incomplete
            + tokens.buffers()[2].to_pybytes()[: tokens.total_values_length]
        )
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._incomplete = data[consumed:]
        return text


def _build_pretokenizer_pattern(limit: int) -> str:
    """Build the pre-tokenizer regex for text whose code points are all below ``limit``."""
    code_points = [*range(0xD800), *range(0xE000, min(limit, 0x40000))]
    characters = pa.array(map(chr, code_points), pa.string())

    def build_char_class(predicate) -> str:
        mask = predicate(characters).to_numpy(zero_copy_only=False)
        runs = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
        return "".join(
            f"{chr(code_points[start])}-{chr(code_points[end - 1])}"
            for start, end in runs
        )

    return PRETOKENIZER_PATTERN.format(
        L=build_char_class(pc.utf8_is_alpha),
        N=build_char_class(pc.utf8_is_numeric),
        S=WHITE_SPACE,
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            added[flag] for added in spec["added_tokens"] for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
