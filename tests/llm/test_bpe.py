"""Test the streaming BPE encoder and decoder against the ``tokenizers`` library."""

import hashlib
import itertools
import os
import random

import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import sort_rows, table
from tillhouse.llm import bpe, queries
from tillhouse.llm.bpe_stream import (
    StreamDecoder,
    StreamEncoder,
    load_vocabulary,
    compute_required_lookahead,
)

# Synthetic fragments that produce token-boundary edge cases when concatenated.
FRAGMENTS = [
    *(
        "'",
        "s",
        "ll",
        "re",
        "ve",
        "l",
        "r",
        "'S",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
    ),
    *(
        "the",
        "ing",
        "é",
        "漢",
        "😀",
        "𝒜",
        "\N{COMBINING ACUTE ACCENT}",
        "\N{NO-BREAK SPACE}",
    ),
    *("1", "2024", "½", "!", "...", "\0", "<|endoftext|>", "<|endof", "text|>", "<|"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    )


def iter_random_chunks(rng: random.Random, sequence, max_size: int):
    position = 0
    while position < len(sequence):
        size = rng.randint(1, max_size)
        yield sequence[position : position + size]
        position += size


def test_chunked_encoding_matches_reference(vocabulary, library):
    rng = random.Random(0)
    encoder = StreamEncoder(vocabulary)
    for _ in range(4000):
        fragments = rng.choices(FRAGMENTS, k=rng.randrange(25))
        text = "".join(fragment * rng.choice([1, 1, 1, 5]) for fragment in fragments)
        ids = [
            token
            for chunk in iter_random_chunks(rng, text, 6)
            for token in encoder.feed(chunk)
        ]
        assert [*ids, *encoder.feed("", final=True)] == library.encode(text).ids, ascii(
            text
        )


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", "0123456789", "-=*'", " \n", "漢字é"]
)
def test_encodes_long_words_with_bounded_memory(vocabulary, library, alphabet):
    rng = random.Random(1)
    encoder = StreamEncoder(vocabulary)
    ids = []
    text = "".join(rng.choices(alphabet, k=6000)) + "s end"
    for chunk in iter_random_chunks(rng, text, 300):
        ids += encoder.feed(chunk)
        assert encoder.buffered <= 2 * vocabulary.lookahead + 100
    assert [*ids, *encoder.feed("", final=True)] == library.encode(text).ids


def test_lookahead_is_sufficient_for_random_merge_lists():
    def apply_merges(text: str) -> list[str]:
        symbols = list(text)
        for pair in merges:
            for i in range(len(text)):
                if tuple(symbols[i : i + 2]) == pair:
                    symbols[i : i + 2] = ["".join(pair)]
        return symbols

    rng = random.Random(2)
    for _ in range(150):
        vocab, merges = list("abc"), []
        while len(merges) < 6:
            pair = tuple(rng.choices(vocab, k=2))
            if "".join(pair) not in vocab:
                vocab.append("".join(pair))
                merges.append(pair)
        text = "".join(rng.choices(vocab, k=12))
        full_tokens, lookahead = apply_merges(text), compute_required_lookahead(merges)
        for prefix_len in range(len(text)):
            prefix_tokens = apply_merges(text[:prefix_len])
            n_stable = sum(
                prefix_len - end >= lookahead
                for end in itertools.accumulate(map(len, prefix_tokens))
            )
            assert prefix_tokens[:n_stable] == full_tokens[:n_stable]


def test_lookahead_follows_merge_chains_of_increasing_rank():
    assert compute_required_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    assert compute_required_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 1
    with pytest.raises(ValueError, match="precedes its parts"):
        compute_required_lookahead([("ab", "c"), ("a", "b")])


def test_chunked_decoding_of_arbitrary_ids_matches_reference(vocabulary, library):
    rng = random.Random(3)
    decoder = StreamDecoder(vocabulary)
    for _ in range(1000):
        ids = [
            rng.randrange(rng.choice([256, 256, 50_300]))
            for _ in range(rng.randrange(12))
        ]
        text = "".join(decoder.feed(chunk) for chunk in iter_random_chunks(rng, ids, 3))
        assert text + decoder.feed([], final=True) == library.decode(
            ids, skip_special_tokens=False
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trips_edge_case_rows(spark, vocabulary, library):
    texts = [
        None,
        "",
        "a<|endoftext|> b",
        "a<|endoftext|> b",
        "Très long 😀. " * 30_000,
    ]
    rows = [(doc_id, text, "mine") for doc_id, text in zip((0, 1, 2, 2, None), texts)]
    docs = table(spark, rows, "doc_id long, text string, token_ids string")
    for row in sort_rows(bpe.decode(bpe.encode(docs, vocabulary), vocabulary)):
        text = row["text"] or ""
        assert (row["token_ids"], row["decoded"]) == (library.encode(text).ids, text)
    invalid_rows = [(0, None), (1, [None, -1, 64, 10**12])]
    ids_df = table(spark, invalid_rows, "doc_id long, token_ids array<long>")
    assert [row["decoded"] for row in sort_rows(bpe.decode(ids_df, vocabulary))] == [
        "",
        "a",
    ]
    assert bpe.encode_and_decode(docs.limit(0), vocabulary).collect() == []


def test_sample_document_digests_match_reference(spark, small_dir, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        )

    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    actual = {
        row[0]: row[1:] for row in queries.token_digests(spark, small_dir).collect()
    }
    assert actual == dict(zip(docs.doc_id, map(compute_digests, docs.text)))
