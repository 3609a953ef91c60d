"""Test the named queries and the pipeline on the sample tables against pure Python references."""

import html
import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from perilbook.llm import queries
from perilbook.llm.__main__ import main
from perilbook.llm.byte_bpe import ByteBpe, with_decoded_bytes
from perilbook.llm.inputs import BPE_RANKS, read_corpus_table, tokenizer_file
from perilbook.sources.scratch import stored
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows,
    generate_text,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def rows(sample_dir):
    return read_sample_rows(sample_dir)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(tokenizer_file(BPE_RANKS))


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def test_word_piece_counts_via_cli(spark, sample_dir, rows, tmp_path, monkeypatch):
    monkeypatch.setattr("perilbook.llm.__main__.build_session", lambda master: spark)
    main(
        [
            "word_piece_counts",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    counts_df = spark.read.parquet(str(tmp_path / "counts")).filter(
        "n_tokens >= n_words"
    )
    assert_rows(
        counts_df.select("doc_id", "n_words"),
        [(doc_id, len(text.split())) for doc_id, text in rows],
    )


def test_benchmark_contamination(spark, sample_dir, rows):
    benchmark_rows = read_sample_rows(sample_dir, "benchmark")
    overlaps = [
        (doc_id, *plain.compute_benchmark_overlap(text, benchmark_rows))
        for doc_id, text in rows
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            digest(",".join(ids)),
            n_matched > 0 and 20 * n_matched >= n_words,
        )
        for doc_id, n_words, n_matched, ids in overlaps
    ]
    assert_rows(queries.benchmark_contamination(spark, sample_dir), expected)


def test_license_notices(spark, sample_dir, rows):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "the MIT License",
    }
    expected = [
        (doc_id, ",".join(key for key in notices if notices[key] in text))
        for doc_id, text in rows
    ]
    assert_rows(
        queries.license_notices(spark, sample_dir).select("doc_id", "licenses"),
        expected,
    )


def test_page_main_texts(spark, sample_dir):
    expected = []
    for page_id, url, page in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>.*</article>", page, re.DOTALL)[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_main_texts(spark, sample_dir), expected)


def test_near_duplicate_documents(spark, sample_dir, rows):
    assert_rows(
        queries.near_duplicate_documents(spark, sample_dir),
        plain.find_duplicate_clusters(rows),
    )


def test_training_shards(spark, sample_dir, rows):
    shards_df = queries.training_shards(spark, sample_dir)
    encoded = [(doc_id, text.encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded
    ]
    assert_rows(shards_df.drop("shard", "slot"), expected)
    assert_rows(
        shards_df.select("slot", "shard"), [divmod(i, 8) for i in range(len(rows))]
    )


def test_document_quality(spark, sample_dir, rows):
    counts = [(doc_id, *plain.compute_quality_counts(text)) for doc_id, text in rows]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in counts]
    assert_rows(
        queries.document_quality(spark, sample_dir).drop("kept", "quality_probability"),
        expected,
    )


def test_repeated_passage_removal(spark, sample_dir, rows):
    expected = [
        (*counts, digest(kept_text))
        for *counts, kept_text in plain.remove_repeated_word_spans(rows)
    ]
    assert_rows(queries.repeated_passage_removal(spark, sample_dir), expected)


def test_byte_bpe_round_trip(spark, sample_dir, rows, vocabulary):
    reference_encoder = plain.build_reference_encoder(vocabulary.ranks)
    encoded = [
        (doc_id, np.array(reference_encoder.encode_ordinary(text), "<u4"), text)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(ids), digest(ids.tobytes()), digest(text))
        for doc_id, ids, text in encoded
    ]
    assert_rows(queries.byte_bpe_round_trip(spark, sample_dir), expected)


def test_repeated_byte_removal(spark, sample_dir, rows):
    expected = [
        (*counts, digest(kept_bytes))
        for *counts, kept_bytes in plain.remove_repeated_byte_spans(rows)
    ]
    assert_rows(queries.repeated_byte_removal(spark, sample_dir), expected)


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, rows, vocabulary
):
    stage_dfs = [read_corpus_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], sample_dir)))
    *text_dfs, encoded_df = stage_dfs
    assert all(df.dtypes == stage_dfs[0].dtypes for df in text_dfs)
    assert text_dfs[-1].filter("n_chars != length(text)").isEmpty()
    _, filtered, deduped, trimmed, decontaminated = (
        dict(df.select("doc_id", "text").collect()) for df in text_dfs
    )

    quality_rows = queries.document_quality(spark, sample_dir).collect()
    assert set(filtered) == {row.doc_id for row in quality_rows if row.kept}
    assert set(deduped) == {
        cluster_id
        for _, cluster_id, _ in plain.find_duplicate_clusters(list(filtered.items()))
    }
    expected = {
        doc_id: text
        for doc_id, *_, text in plain.remove_repeated_word_spans(list(deduped.items()))
        if text
    }
    assert {
        doc_id: " ".join(text.split()) for doc_id, text in trimmed.items()
    } == expected
    benchmark_rows = read_sample_rows(sample_dir, "benchmark")
    overlaps = {
        doc_id: plain.compute_benchmark_overlap(text, benchmark_rows)
        for doc_id, text in trimmed.items()
    }
    assert set(decontaminated) == {
        doc_id
        for doc_id, (n_words, n_matched, _) in overlaps.items()
        if 20 * n_matched < n_words
    }
    assert (
        len(rows) > len(filtered) > len(deduped) >= len(trimmed) > len(decontaminated)
        and trimmed != deduped
    )
    decoded_df = with_decoded_bytes(encoded_df, vocabulary).selectExpr(
        "doc_id", "string(decoded)"
    )
    assert_rows(decoded_df, decontaminated.items())


@pytest.mark.parametrize(
    ("given", "kept"), [([], []), (EDGE_CASE_ROWS, [None, -6, 4, 5, 5, 2**63 - 1])]
)
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, given, kept):
    ids, texts = ([row[column] for row in given] for column in (0, 1))
    null_columns = {
        name: pa.nulls(len(given), pa.string())
        for name in ("lang", "source", "kept", "digest", "doc")
    }
    docs = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **null_columns,
    }
    docs["n_chars"] = pa.nulls(len(given), pa.int64())
    for name, table in {
        "documents": docs,
        "benchmark": {"item_id": [1], "text": [generate_text(20, 99)]},
    }.items():
        pq.write_table(pa.table(table), tmp_path / f"{name}.parquet")
    assert_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id"),
        [(doc_id,) for doc_id in kept],
    )
