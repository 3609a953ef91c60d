"""Test that weighted MinHash estimates Jaccard similarity and clusters match an all-pairs comparison."""

import numpy as np
import pytest

from perilbook.llm import near_duplicates
from perilbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from perilbook.llm.weighted_minhash import weighted_minhash_signature
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows,
    documents,
    replace_words,
    generate_text,
)


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_signature_match_rate_approximates_weighted_jaccard_similarity(spread):
    rng = np.random.default_rng(1)
    shingles = rng.integers(-(2**63), 2**63, 300)
    weights_a = rng.uniform(0.2, 20, 300)
    weights_b = weights_a * rng.lognormal(0, spread, 300)
    weights_b[:20] = 0
    matches = weighted_minhash_signature(
        shingles, weights_a, 6000
    ) == weighted_minhash_signature(shingles[20:], weights_b[20:], 6000)
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert matches.mean() == pytest.approx(similarity, abs=0.02)


def test_clusters_match_reference_for_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, "ONE "),
        (8, replace_words(EDGE_CASE_ROWS[-1][1], 50, 1)),
    ]
    assert_rows(
        near_duplicate_classes(documents(spark, rows)),
        plain.find_duplicate_clusters(rows),
    )


@pytest.mark.parametrize("tile_shingles", [1500, 2**18])
def test_large_buckets_with_transitive_and_borderline_pairs_match_reference(
    spark, tile_shingles
):
    texts = [replace_words(generate_text(150, 1), 1 + i % 4, i) for i in range(60)]
    for i in range(90):
        texts.append(replace_words(texts[i], 1 + i % 2, 100 + i))
    rows = list(enumerate(texts + [generate_text(30, 10 + i) for i in range(100)]))
    expected = plain.find_duplicate_clusters(rows)
    assert 5 < len({cluster_id for _, cluster_id, _ in expected[:150]}) < 140
    config = SimilarityConfig(tile_shingles=tile_shingles)
    assert_rows(near_duplicate_classes(documents(spark, rows), config), expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(300, 1)
    other_text = generate_text(300, 2)
    rows = [
        (None, text),
        *[(3, replace_words(text, 1, 1))] * 2,
        (4, text),
        *[(None, other_text)] * 2,
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (6, ""), (5, None)])
    )
    assert_rows(deduplicated_df, [rows[1], (None, other_text), (5, None)])


def test_skips_pairwise_comparison_for_texts_linked_by_pivots(spark, monkeypatch):
    # Each text shares 96 percent of its weight with all the others, so the pivots alone connect them.
    rows = [
        (i, f"{generate_text(304, 1)} {generate_text(12, 10 + i)}") for i in range(120)
    ]
    original_remaining_links = near_duplicates._remaining_links
    member_counts = []

    def spy_remaining_links(members_df, *args):
        member_counts.append(members_df.count())
        return original_remaining_links(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_remaining_links", spy_remaining_links)
    assert_rows(
        near_duplicate_classes(documents(spark, rows)),
        plain.find_duplicate_clusters(rows),
    )
    assert member_counts == [0]


def test_prunes_texts_with_too_much_unique_content_before_pairwise_comparison(
    spark, monkeypatch
):
    # Each text shares 83 percent of its weight with all the others, which gives a similarity of 0.71.
    rows = [
        (i, f"{generate_text(304, 1)} {generate_text(60, 10 + i)}") for i in range(120)
    ]
    original_remaining_links = near_duplicates._remaining_links
    member_counts = []

    def spy_remaining_links(members_df, *args):
        member_counts.append(members_df.count())
        return original_remaining_links(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_remaining_links", spy_remaining_links)
    assert_rows(
        near_duplicate_classes(documents(spark, rows)),
        [(doc_id, doc_id, 1) for doc_id, _ in rows],
    )
    assert member_counts == [0]


@pytest.mark.parametrize("copies", [2, 200])
def test_detects_near_duplicates_regardless_of_cluster_size(spark, copies):
    duplicates = [
        (i, replace_words(generate_text(300, 1), 3, i)) for i in range(copies)
    ]
    unique_rows = [(1000 + i, generate_text(300, 10 + i)) for i in range(50)]
    expected = [(doc_id, 0, copies) for doc_id, _ in duplicates] + [
        (doc_id, doc_id, 1) for doc_id, _ in unique_rows
    ]
    assert_rows(
        near_duplicate_classes(documents(spark, duplicates + unique_rows)), expected
    )


def test_common_footer_is_downweighted_relative_to_unique_content(spark):
    rows = [
        (i, f"{generate_text(200, 10 + i)} {generate_text(70, 1)}") for i in range(100)
    ]
    expected = [
        (0, 0, 2),
        (100, 0, 2),
        *((doc_id, doc_id, 1) for doc_id in range(1, 100)),
    ]
    assert_rows(
        near_duplicate_classes(
            documents(spark, [*rows, (100, generate_text(200, 10))])
        ),
        expected,
    )
