"""Tests for BPE encoding and decoding, checked against the ``tokenizers`` library and a naive BPE implementation."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyworks.llm import word_memory
from tallyworks.llm.byte_pairs import BytePairs, decode_tokens, encode_texts
from tallyworks.llm.jobs import BYTE_PAIR_FILE, document_tokens
from tallyworks.llm.ragged import Ragged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_fuzz_text,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    sha256,
    get_tokenizer_path,
)
from tests.support import SAMPLE_DATASET, get_data_dir, rows


@pytest.fixture(scope="module")
def vocabulary() -> BytePairs:
    return BytePairs.load(get_tokenizer_path(BYTE_PAIR_FILE))


@pytest.fixture
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(BYTE_PAIR_FILE))


def encode_with_library(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def apply_merges(word: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        pos = min(candidates)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


def random_merges(seed: int) -> tuple[dict[bytes, int], list[tuple[bytes, bytes]]]:
    """Generate token IDs and random merges over a two-letter alphabet. Unlike in trained BPE, many tokens are unreachable."""
    rng = random.Random(seed)
    ids = {bytes([byte]): byte for byte in range(256)}
    merges = []
    tokens = [b"a", b"b"]
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in ids and len(left + right) <= 6:
            ids[left + right] = 400 - len(merges)
            merges.append((left, right))
            tokens.append(left + right)
    return ids, merges


@pytest.mark.parametrize("bound", [0, 300, 100_000])
def test_word_cache_size_does_not_affect_token_ids(
    vocabulary, library, monkeypatch, bound
):
    monkeypatch.setattr(word_memory, "REMEMBERED_WORDS", bound)
    for seed in [*range(20), *range(20)]:
        texts = [generate_text(seed, 60), generate_fuzz_text(seed, 30), "long" * 40][
            : seed % 4
        ]
        assert vocabulary.encode(texts).lists().to_pylist() == encode_with_library(
            library, texts
        )


@pytest.mark.parametrize("special", [True, False])
def test_encoding_matches_library_on_edge_cases(vocabulary, library, special):
    rng = random.Random(0)
    long_words = [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("etaoinshr", "0123456789", "-=*", "語言é")
    ]
    random_unicode = "".join(
        chr(code_point)
        for code_point in rng.sample(range(0x32000), 5_000)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *long_words,
        random_unicode,
        *[generate_fuzz_text(seed, seed % 30) for seed in range(4_000)],
    ]
    library.encode_special_tokens = not special
    assert vocabulary.encode(texts, special).lists().to_pylist() == encode_with_library(
        library, texts
    )


@pytest.mark.parametrize("seed", range(8))
def test_encoding_matches_naive_bpe_on_short_and_long_words(seed):
    ids, merges = random_merges(seed)
    words = [
        bytes(word) for length in range(1, 10) for word in product(b"ab", repeat=length)
    ]
    words += [
        bytes(random.Random(length).choices(b"ab", k=length))
        for length in (63, 64, 65, 200)
    ]
    actual = (
        BytePairs(ids, merges).encode_words(Ragged.of_bytes(words)).lists().to_pylist()
    )
    assert actual == [
        [ids[token] for token in apply_merges(word, merges)] for word in words
    ]


@pytest.mark.parametrize("seed", range(8))
def test_pair_is_compatible_iff_its_bytes_encode_to_same_pair(seed):
    ids, merges = random_merges(seed)
    tokens = [
        token
        for token in ids
        if set(token) <= set(b"ab") and apply_merges(token, merges) == [token]
    ]
    pairs = list(product(tokens, repeat=2))
    left, right = np.array([(ids[a], ids[b]) for a, b in pairs]).T
    is_compatible = BytePairs(ids, merges).compatible(
        left, right, np.full(len(pairs), len(merges))
    )
    assert is_compatible.tolist() == [
        apply_merges(a + b, merges) == [a, b] for a, b in pairs
    ]


def test_load_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="only plain byte-level BPE"):
        BytePairs.load(get_tokenizer_path("word_bpe_49k.json"))


def test_edge_case_rows_round_trip_without_shuffle(table, vocabulary, library, capsys):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        "a<|endoftext|>b",
        generate_text(1, 500_000),
    ]
    docs_df = table(
        f"{TEXT_SCHEMA}, token_ids string, decoded int, _record int",
        [(None, text, "old", 1, 7) for text in texts],
    )
    result_df = decode_tokens(encode_texts(docs_df, vocabulary), vocabulary)
    assert result_df.columns == docs_df.columns and "Exchange" not in get_physical_plan(
        result_df, capsys
    )
    expected = [
        (None, text, ids, text or "", 7)
        for text, ids in zip(texts, encode_with_library(library, texts))
    ]
    assert list(map(tuple, result_df.collect())) == expected
    assert (
        decode_tokens(encode_texts(table(TEXT_SCHEMA), vocabulary), vocabulary).count()
        == 0
    )
    assert rows(encode_texts(table(TEXT_SCHEMA, [(1, None)]), vocabulary)) == [
        (1, None, [])
    ]


def test_invalid_utf8_becomes_replacement_character(table, vocabulary):
    docs_df = table("raw binary", [(b"a\xffb",)]).selectExpr("string(raw) AS text")
    assert (
        decode_tokens(encode_texts(docs_df, vocabulary), vocabulary)
        .select("decoded")
        .first()
        .decoded
        == "a\ufffdb"
    )


@pytest.mark.parametrize("skip", [False, True])
def test_decoding_matches_library_on_arbitrary_ids(table, vocabulary, library, skip):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(300), 50_256, 60_000], k=rng.randrange(12))
        for _ in range(500)
    ]
    encoded_df = table(
        "token_ids array<bigint>", [(ids,) for ids in [*id_lists, None, [None, -5, 64]]]
    )
    expected = [*library.decode_batch(id_lists, skip_special_tokens=skip), "", "a"]
    assert [
        row.decoded for row in decode_tokens(encoded_df, vocabulary, skip).collect()
    ] == expected


def test_sample_report_matches_library(spark, library):
    doc_ids, texts = zip(*read_sample_rows("documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(doc_ids, encode_with_library(library, texts))
    ]
    assert rows(document_tokens(spark, get_data_dir(SAMPLE_DATASET))) == sorted(
        expected
    )
