"""Test that winnowing finds every matching benchmark n-gram with both broadcast and shuffle joins."""

import random

import pytest

from perilbook.llm import decontamination
from perilbook.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    drop_contaminated,
    with_benchmark_overlap,
)
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, assert_rows, documents, generate_text

parametrize_join_strategy = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"]
)


def check(spark, rows, items, broadcast_limit):
    overlap_df = with_benchmark_overlap(
        documents(spark, rows), documents(spark, items, "item_id"), 13, broadcast_limit
    )
    expected = [
        (doc_id, *plain.compute_benchmark_overlap(text, items)) for doc_id, text in rows
    ]
    assert_rows(overlap_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


@parametrize_join_strategy
def test_overlap_matches_reference_for_edge_cases(spark, limit):
    items = [
        (1, None),
        (2, "?!"),
        (None, generate_text(20, 1)),
        (10, "ONE."),
        (9, generate_text(30, 3)),
        (9, generate_text(14, 2)),
    ]
    check(
        spark,
        EDGE_CASE_ROWS,
        [*items, (100, generate_text(30, 3).upper().replace("É", "é")), (11, "äö")],
        limit,
    )


@parametrize_join_strategy
def test_overlap_for_varying_item_lengths_with_small_vocabulary(spark, limit):
    rng = random.Random(1)
    items = [(size, " ".join(rng.choices("ab", k=size))) for size in range(5, 60)]
    rows = [(i, ",".join(rng.choices("aAbc", [9, 9, 18, 1], k=i))) for i in range(120)]
    check(spark, rows, [*items, (2, "c c"), (3, "c a b"), (4, "b b c a")], limit)


@parametrize_join_strategy
def test_empty_benchmark_has_no_overlap(spark, limit):
    check(spark, EDGE_CASE_ROWS[:8], [], limit)


def test_contamination_threshold_is_five_percent_of_words(spark):
    benchmark_df = documents(spark, [(1, generate_text(30, 1))], "item_id")
    rows = [
        (1, f"{generate_text(247, 2)} {generate_text(13, 1)}"),
        (2, f"{generate_text(248, 2)} {generate_text(13, 1)}"),
        (3, generate_text(12, 1)),
    ]
    docs_df = documents(spark, [*rows, (4, None)])
    assert_rows(drop_contaminated(docs_df, benchmark_df), [*rows[1:], (4, None)])
    assert with_benchmark_overlap(docs_df, benchmark_df).filter(
        "contaminated"
    ).first().hit_spans == [(247, 260)]


def test_shared_phrase_shorter_than_window_does_not_match(spark):
    phrase = generate_text(12, 1)
    items = [(i, f"before{i} {phrase} after{i}") for i in range(200)]
    rows = [(i, f"left{i} {phrase} right{i}") for i in range(200)]
    docs_df = documents(spark, [*rows, (200, f"{phrase} after7")])
    benchmark_df = documents(spark, items, "item_id").selectExpr(
        "string(item_id) item_id", "binary(text) text"
    )
    matches_df = decontamination._find_matching_windows(docs_df, benchmark_df, 13)
    assert_rows(matches_df.select("doc", "windows.item_id"), [(200, ["7"])])
