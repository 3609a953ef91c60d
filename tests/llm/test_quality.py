"""Test quality signal counts, label model parameter recovery, and verdict agreement with labels."""

import numpy as np
import pytest

from perilbook.llm.label_model import estimate
from perilbook.llm.quality import drop_low_quality, with_quality_verdicts
from perilbook.llm.quality_signals import with_quality_signals
from perilbook.llm.queries import document_quality
from tests.comparison import get_physical_plan
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows,
    documents,
    generate_text,
    read_sample_rows,
)


def test_signals_match_reference_for_edge_cases(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n \nx\n \nx\r\nx",
        "<a>#|b",
        "a b\nc a\tb c d",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 10)]
    signals_df = with_quality_signals(documents(spark, rows))
    counts_df = signals_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows(
        counts_df,
        [(doc_id, *plain.compute_quality_counts(text)) for doc_id, text in rows],
    )
    assert "Python" not in get_physical_plan(signals_df)


def test_label_model_recovers_simulated_rule_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) >= 0.7] = 0
    model = estimate(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    assert model.shares == pytest.approx([0.3, 0.7], abs=0.03)


def test_base_thresholds_at_boundary_values(spark):
    half_repeated = (
        f"{generate_text(25, 3)} {generate_text(50, 4)} {generate_text(25, 3)}"
    )
    rows = [
        (1, generate_text(49, 1)),
        (2, generate_text(50, 2)),
        (3, half_repeated),
        (4, f"{half_repeated} {generate_text(1, 4)}"),
    ]
    verdicts_df = with_quality_verdicts(
        with_quality_signals(documents(spark, [*rows, (5, None)]))
    )
    assert_rows(
        verdicts_df.filter("base_failed").select("doc_id", "kept"),
        [(1, False), (4, False), (5, False)],
    )


def test_keeps_documents_failing_one_rule_and_drops_those_failing_several(spark):
    clean_rows = [(i, generate_text(100, i)) for i in range(60)]
    unpunctuated_row = (60, generate_text(100, 60).replace(".", ""))
    # Deliberately corrupt the text with symbols.
    noisy_rows = [
        (70 + n, generate_text(100, 70 + n).replace(" ", sep))
        for n, sep in enumerate(["### ", " | "] * 3)
    ]
    filtered_df = drop_low_quality(
        documents(
            spark, [*clean_rows, unpunctuated_row, *noisy_rows, (None, None), (0, "")]
        )
    )
    assert_rows(filtered_df, [*clean_rows, unpunctuated_row])


def test_keeps_all_rows_of_clean_corpus(spark):
    rows = [(i % 190 or None, generate_text(50 + i, i)) for i in range(200)]
    assert_rows(drop_low_quality(documents(spark, rows)), rows)


def test_verdicts_agree_with_held_out_labels(spark, large_dir):
    labels = dict(read_sample_rows(large_dir, "labels"))
    verdicts = (
        document_quality(spark, large_dir)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    prediction == label
                    for doc_id, prediction in verdicts
                    if labels.get(doc_id) == label
                ]
            )
            > 0.99
        )
