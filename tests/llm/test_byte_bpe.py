import sys
from base64 import b64encode
from itertools import product

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywatch.llm.byte_bpe import (
    SPLIT_PATTERN,
    Encoder,
    decode_tokens,
    encode_texts,
    read_ranks,
    splitter,
)
from tallywatch.llm.queries import BYTE_RANKS, tokenizer_file
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns

TEXT_FRAGMENTS = [
    *"ab  \n\t'=-1é日😀",
    "'re",
    "'ll",
    "the",
    " international",
    "ization",
    "aaaaaaa",
    "=====",
]


def make_reference_encoder(ranks: dict):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file(BYTE_RANKS)


@pytest.fixture(scope="module")
def expected_ids(path):
    return make_reference_encoder(read_ranks(path))


@pytest.fixture(scope="module")
def encoders(path) -> list[Encoder]:
    return [
        Encoder(read_ranks(path), splitter(), leaf_size)
        for leaf_size in (1, 2, 3, 7, 16, 1024)
    ]


@settings(max_examples=600, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
    | st.text(max_size=40)
)
def test_encoding_matches_tiktoken_for_any_leaf_size(encoders, expected_ids, text):
    for encoder in encoders:
        assert encoder.encode(text).tolist() == expected_ids(text)


def test_encoding_matches_tiktoken_across_unicode_versions(encoders, expected_ids):
    characters = [*map(chr, range(0xD800)), *map(chr, range(0xE000, 0x40000))]
    for start in range(0, len(characters), 1_000):
        text = " ".join(f"{char}'s" for char in characters[start : start + 1_000])
        assert encoders[-1].encode(text).tolist() == expected_ids(text)


@pytest.mark.parametrize("leaf_size", range(1, 9))
def test_handles_cascading_boundary_merges_and_unmergeable_tokens(leaf_size):
    letters = b"abcdefghijklmnop"
    pairs = [letters[n : n + 2] for n in range(len(letters) - 1)]
    for merge_order in (pairs, pairs[::-1]):
        tokens = [
            *(bytes([byte]) for byte in range(256)),
            *merge_order,
            b" unmergeable",
        ]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        text = "abcdefghijklmno unmergeable bcdefghijklmnop unmergeables"
        assert Encoder(ranks, splitter(), leaf_size).encode(
            text
        ).tolist() == make_reference_encoder(ranks)(text)


def test_round_trips_edge_case_duplicate_and_long_texts(spark, path, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "many words " * 100_000,
        " " + "a" * 100_000,
        "語" * 30_000,
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs = with_clashing_columns(documents(spark, rows))
    decoded = decode_tokens(encode_texts(docs, path), path)
    assert decoded.columns == docs.columns
    results = decoded.select("text", "token_ids", "decoded").collect()
    assert len(results) == len(rows)
    for text, token_ids, decoded_bytes in results:
        assert (token_ids, decoded_bytes) == (
            expected_ids(text or ""),
            (text or "").encode(),
        )
    assert decode_tokens(encode_texts(docs.limit(0), path), path).collect() == []


def test_invalid_token_ids_decode_to_null(spark, path, expected_ids):
    token_id_lists = [None, [], [1, None], [-1], [10**6], expected_ids("ok")]
    encoded = make_df(spark, enumerate(token_id_lists), "n int, token_ids array<long>")
    decoded = decode_tokens(encoded, path).selectExpr("n", "cast(decoded AS string)")
    assert_rows(decoded, enumerate([None, "", None, None, None, "ok"]))


@pytest.mark.parametrize("leaf_size", [1, 2, 1024])
def test_decodes_arbitrary_bytes_with_non_contiguous_ranks(spark, tmp_path, leaf_size):
    tokens = {0: b",", 1: b"?", 3: b"\xff\x00", 4: b"\xe6"}
    ranks_file = tmp_path / "ranks.tiktoken"
    ranks_file.write_bytes(
        b"".join(
            b"%s %d\n" % (b64encode(token), rank) for rank, token in tokens.items()
        )
    )
    token_id_lists = [[4, 0, 3, 1, 3], [], None, [2], [0, 2, 2], [0, 1, 5], [2**32]]
    encoded = make_df(spark, enumerate(token_id_lists), "n int, token_ids array<long>")
    rows = (
        decode_tokens(encoded, str(ranks_file), leaf_size=leaf_size)
        .orderBy("n")
        .collect()
    )
    assert [row.decoded for row in rows] == [
        b"\xe6,\xff\x00?\xff\x00",
        b"",
        *[None] * 5,
    ]


def test_encoder_cache_memory_is_bounded(path):
    encoder = Encoder(read_ranks(path), splitter())
    letters = "abcdefghijkl"
    for first_letter in letters:
        encoder.encode(" ".join(map("".join, product(first_letter, *[letters] * 4))))
        cache_objects = [encoder.pieces, *encoder.pieces, *encoder.pieces.values()]
        assert sum(map(sys.getsizeof, cache_objects)) < 12 << 20
