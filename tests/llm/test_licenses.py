"""Test that exact and edited license notices are detected at any offset, without false positives."""

import random

import pytest

from perilbook.llm.licenses import TemplateIndex, load_templates, with_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows,
    documents,
    replace_words,
    generate_text,
)


@pytest.fixture(scope="module")
def index():
    return TemplateIndex(load_templates())


def detect_licenses(index, *texts):
    return [names for names, _ in index.scan([text.encode() for text in texts])]


def test_identifies_each_license_at_every_offset(index):
    for name, notices in load_templates().items():
        texts = [
            f"{generate_text(offset, offset)} {notice} {generate_text(9, offset)}"
            for notice in notices
            for offset in range(12)
        ]
        assert detect_licenses(index, *texts, *notices) == [[name]] * (
            len(texts) + len(notices)
        )


def test_edited_notices_match_iff_shingle_overlap_meets_threshold():
    rng = random.Random(1)
    notices = {
        f"made up {size}": " ".join(f"w{size}x{n}" for n in range(size))
        for size in range(2, 60)
    }
    index = TemplateIndex({name: [notice] for name, notice in notices.items()})
    for name, notice in list(notices.items()) * 5:
        words = notice.split()
        edited_notice = replace_words(
            notice, rng.randint(0, len(words) // 5), rng.random()
        )
        n_shared_shingles = sum(
            f" {first} {second} " in f" {edited_notice} "
            for first, second in zip(words, words[1:])
        )
        text = f"{generate_text(rng.randrange(9), 1)} {edited_notice} {generate_text(20, 2)}"
        assert detect_licenses(index, text) == [
            [name] * (n_shared_shingles / (len(words) - 1) >= 0.8)
        ]


def test_does_not_match_scattered_words_or_across_documents(index):
    scattered = f"all rights {generate_text(30, 1)} rights reserved"
    assert detect_licenses(index, scattered, "All", "rights reserved") == [[]] * 3


def test_handles_edge_case_rows_and_reports_match_spans(spark, index):
    rows = [
        *EDGE_CASE_ROWS,
        (9, "Ä ALL RIGHTS\nRESERVED. Under the MIT license; all rights reserved"),
    ]
    licenses_df = with_licenses(documents(spark, rows), index)
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    expected = [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS] + [
        (9, [all_rights_reserved, "MIT"])
    ]
    assert_rows(licenses_df.select("doc_id", "licenses"), expected)
    matches = licenses_df.filter("doc_id = 9").first().license_matches
    assert matches == [
        (all_rights_reserved, 1.0, 3, 22),
        ("MIT", 1.0, 30, 45),
        (all_rights_reserved, 1.0, 47, 66),
    ]


def test_rejects_single_word_template():
    with pytest.raises(ValueError, match="two words"):
        TemplateIndex({"short": ["free"]})
