"""Test exact removal of passages that already appear in an earlier document."""

import random

import pytest
from pyspark.sql.functions import regexp_replace, trim

from perilbook.llm.repeated_passages import (
    drop_repeated_passages,
    with_repeated_passages,
)
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, assert_rows, documents, generate_text


def check(spark, rows, window=50):
    annotated_df = with_repeated_passages(documents(spark, rows), window)
    normalized_text = trim(regexp_replace("kept_text", r"\s+", " "))
    assert_rows(
        annotated_df.select("doc_id", "n_words", "n_removed", normalized_text),
        plain.remove_repeated_word_spans(rows, window),
    )


def test_edge_case_rows(spark):
    check(spark, EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    ("window", "ids"), [(1, 60), (2, 40), (5, 60), (9, 3), (12, 60), (12, 40)]
)
def test_random_texts_from_two_word_vocabulary(spark, window, ids):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab", [3, 1], k=rng.randrange(60))) for _ in range(60)
    ]
    check(spark, [(i % ids, text) for i, text in enumerate(texts)], window)


def test_removes_only_passages_of_at_least_fifty_words(spark):
    rows = [
        (1, generate_text(50, 1)),
        (2, f"other\n{generate_text(49, 1)} last"),
        (3, f"first\n{generate_text(50, 1)} \n last\n"),
    ]
    result_df = drop_repeated_passages(
        documents(spark, [*rows, (4, generate_text(50, 1)), (5, None)])
    )
    assert_rows(result_df, [*rows[:2], (3, "first\nlast\n"), (5, None)])


def test_removed_spans_use_byte_offsets(spark):
    passage = generate_text(55, 1)
    annotated_df = with_repeated_passages(
        documents(spark, [(1, passage), (2, f"é {passage} z")])
    )
    assert annotated_df.filter("doc_id = 2").first().removed_spans == [
        (3, 3 + len(passage.encode()))
    ]


def test_corpus_without_repeats_is_unchanged(spark):
    rows = [(doc_id, generate_text(100, doc_id)) for doc_id in range(5)]
    assert_rows(drop_repeated_passages(documents(spark, rows)), rows)
