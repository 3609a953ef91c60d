"""Test suffix array construction and its use in finding every byte in a repeated window."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from perilbook.llm.repeated_bytes import with_repeated_bytes
from perilbook.llm.suffix_arrays import build_suffix_arrays
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, assert_rows, documents, generate_text


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(bytes) | st.binary(),
        max_size=6,
    )
)
def test_suffix_arrays_equal_sorted_suffixes(texts):
    expected = []
    for text in texts:
        expected += [
            len(expected) + start
            for start in sorted(range(len(text)), key=lambda offset: text[offset:])
        ]
    assert (
        build_suffix_arrays(
            b"".join(texts), np.array([len(text) for text in texts], int)
        ).tolist()
        == expected
    )


def check(spark, rows, window=200, **options):
    annotated_df = with_repeated_bytes(documents(spark, rows), window, **options)
    actual_df = annotated_df.select(
        "doc_id", "n_bytes", "n_removed", size("removed_spans"), "kept_bytes"
    )
    assert_rows(actual_df, plain.remove_repeated_byte_spans(rows, window))


def test_edge_case_rows(spark):
    check(spark, EDGE_CASE_ROWS)


def test_matches_may_overlap_but_not_cross_document_boundaries(spark):
    text = generate_text(60, 1).replace("é", "e")
    split_rows = [(4, text[:150]), (5, text[150:300]), (6, text[:300])]
    periodic_rows = [
        (1, "a" * 200),
        (2, "b" * 201),
        (3, "xyz" * 9000),
        (7, "é" * 101),
        (8, "c" * 199),
    ]
    check(spark, split_rows + periodic_rows)


@pytest.mark.parametrize(
    ("window", "part_bytes"), [(1, 100), (7, 10**6), (12, 30), (20, 10**6), (35, 60)]
)
def test_two_letter_alphabet_with_and_without_anchor_splitting(
    spark, window, part_bytes
):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", [6, 1], k=rng.randrange(150))) for _ in range(60)
    ]
    check(spark, list(enumerate(texts)), window, part_bytes=part_bytes)


def test_detects_passage_embedded_in_every_document(spark):
    check(
        spark,
        [
            (
                n,
                f"{generate_text(40, n)} {generate_text(45, -1000)} {generate_text(40, 500 + n)}",
            )
            for n in range(300)
        ],
    )
