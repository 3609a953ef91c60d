"""Test that chunked BPE encoding matches unchunked encoding and decodes to the original bytes."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perilbook.llm.byte_bpe import (
    ByteBpe,
    with_decoded_bytes,
    with_round_trip,
    with_token_ids,
)
from perilbook.llm.inputs import BPE_RANKS, tokenizer_file
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, assert_rows, documents

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u3000'a1.!é中。\U0001f30b",
    "'ll",
    "'s",
    "the",
    "  ",
]
TEXT_FRAGMENTS += [" " * 1001, "\n" * 1000]


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(tokenizer_file(BPE_RANKS))


@pytest.fixture(scope="module")
def in_one_piece(vocabulary):
    return plain.build_reference_encoder(vocabulary.ranks).encode_ordinary


@pytest.fixture(scope="module")
def cutting_everywhere(vocabulary):
    return ByteBpe(vocabulary.ranks, part_chars=0)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_chunking_preserves_token_ids(cutting_everywhere, in_one_piece, text):
    assert cutting_everywhere.encode(text).tolist() == in_one_piece(text)


def test_edge_case_rows_round_trip(spark, vocabulary, in_one_piece):
    rows = [*EDGE_CASE_ROWS, (9, "<|endoftext|>")]
    result_df = with_decoded_bytes(
        with_token_ids(documents(spark, rows), vocabulary), vocabulary
    )
    expected = [
        (doc_id, in_one_piece(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows(result_df.select("doc_id", "token_ids", "decoded"), expected)

    expected_packed = [
        (doc_id, np.array(ids, "<u4").tobytes(), data) for doc_id, ids, data in expected
    ]
    assert_rows(
        with_round_trip(documents(spark, rows), vocabulary).drop("text", "n_tokens"),
        expected_packed,
    )


@pytest.mark.parametrize("filler", [" ", "a"])
def test_long_text_without_split_boundary_round_trips(vocabulary, filler):
    text = f"x{filler * 2_000_000}y"
    assert vocabulary.decode(vocabulary.encode(text)) == text.encode()


def test_decode_preserves_partial_utf8_and_returns_null_for_invalid_ids(
    spark, vocabulary
):
    token_id_lists = [[vocabulary.ranks[b"\xc3"]], [], None, [10**6], [-1], [5, None]]
    tokens_df = spark.createDataFrame(
        enumerate(token_id_lists), "n int, token_ids array<int>"
    )
    decoded_df = with_decoded_bytes(tokens_df, vocabulary)
    assert_rows(
        decoded_df.select("n", "decoded"),
        enumerate([b"\xc3", b"", b"", None, None, None]),
    )
