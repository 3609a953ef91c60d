"""Test that every operator handles empty input and extra columns with arbitrary names."""

import pytest
from pyspark.sql.functions import col, lit

from perilbook.llm.byte_bpe import (
    ByteBpe,
    with_decoded_bytes,
    with_round_trip,
    with_token_ids,
)
from perilbook.llm.decontamination import drop_contaminated, with_benchmark_overlap
from perilbook.llm.html_extraction import with_main_text
from perilbook.llm.licenses import TemplateIndex, load_templates, with_licenses
from perilbook.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from perilbook.llm.quality import drop_low_quality, with_quality_verdicts
from perilbook.llm.quality_signals import with_quality_signals
from perilbook.llm.repeated_bytes import with_repeated_bytes
from perilbook.llm.repeated_passages import (
    drop_repeated_passages,
    with_repeated_passages,
)
from perilbook.llm.sharding import shuffle_into_shards
from perilbook.llm.token_counts import PieceCounter, with_token_counts
from tests.llm.corpora import assert_rows, documents, generate_text

BYTE_TOKENIZER = ByteBpe({bytes([byte]): byte for byte in range(256)})

# Names that collide with the operators' output or intermediate columns, or that need quoting.
CONFLICTING_COLUMNS = """doc variant digest component own start votes kept contaminated N_WORDS n_tokens shard slot
    item_id token_ids decoded licenses n_chars n_removed kept_text a.b `c""".split()


def benchmark(docs):
    return documents(docs.sparkSession, [(1, generate_text(20, 3))], "item_id")


COLUMN_ADDING_OPERATORS = {
    "token counts": lambda docs: with_token_counts(docs, PieceCounter(["ka"], ["lo"])),
    "overlap": lambda docs: with_benchmark_overlap(docs, benchmark(docs)),
    "overlap by shuffle": lambda docs: with_benchmark_overlap(
        docs, benchmark(docs), max_broadcast_bytes=0
    ),
    "licenses": lambda docs: with_licenses(docs, TemplateIndex(load_templates())),
    "main text": lambda docs: with_main_text(docs.withColumn("html", col("text"))),
    "shards": lambda docs: shuffle_into_shards(docs, 2),
    "quality": lambda docs: with_quality_verdicts(with_quality_signals(docs)),
    "passages": with_repeated_passages,
    "round trip": lambda docs: with_round_trip(docs, BYTE_TOKENIZER),
    "token ids": lambda docs: with_decoded_bytes(
        with_token_ids(docs, BYTE_TOKENIZER), BYTE_TOKENIZER
    ),
    "bytes": with_repeated_bytes,
}
FILTER_OPERATORS = {
    "drop junk": drop_low_quality,
    "drop duplicates": drop_near_duplicates,
    "drop passages": drop_repeated_passages,
    "drop contaminated": lambda docs: drop_contaminated(docs, benchmark(docs)),
}
OPERATORS = (
    COLUMN_ADDING_OPERATORS | FILTER_OPERATORS | {"classes": near_duplicate_classes}
)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, name):
    assert OPERATORS[name](documents(spark, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_are_preserved_or_replaced_without_affecting_results(spark, name):
    docs = documents(
        spark,
        [
            (1, generate_text(80, 1)),
            (2, generate_text(80, 1)),
            (3, generate_text(80, 3)),
            (4, "short"),
        ],
    )
    wide_docs = docs.select(
        "*",
        *(lit("extra").alias(column) for column in CONFLICTING_COLUMNS),
        lit(None).alias("void")
    )
    baseline_result = OPERATORS[name](docs)
    wide_result = OPERATORS[name](wide_docs)
    assert_rows(
        wide_result.select(baseline_result.columns),
        map(tuple, baseline_result.collect()),
    )

    if name in COLUMN_ADDING_OPERATORS | FILTER_OPERATORS:
        passthrough_columns = [
            column
            for column in CONFLICTING_COLUMNS
            if column.lower() not in baseline_result.columns
        ]
        assert {
            row[column]
            for row in wide_result.collect()
            for column in passthrough_columns
        } == {"extra"}
    if name in FILTER_OPERATORS:
        assert wide_result.columns == wide_docs.columns
