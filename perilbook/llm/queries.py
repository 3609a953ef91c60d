"""Queries that apply each operator to a full corpus table. Each takes a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from perilbook.llm.byte_bpe import ByteBpe, with_round_trip
from perilbook.llm.decontamination import with_benchmark_overlap
from perilbook.llm.columns import utf8_bytes
from perilbook.llm.html_extraction import fit_shape_weights, with_main_text
from perilbook.llm.inputs import (
    BPE_RANKS,
    PIECE_MODEL,
    read_corpus_table,
    tokenizer_file,
)
from perilbook.llm.licenses import TemplateIndex, load_templates, with_licenses
from perilbook.llm.near_duplicates import near_duplicate_classes
from perilbook.llm.quality import with_quality_verdicts
from perilbook.llm.quality_signals import with_quality_signals
from perilbook.llm.repeated_bytes import with_repeated_bytes
from perilbook.llm.repeated_passages import with_repeated_passages
from perilbook.llm.sharding import shuffle_into_shards
from perilbook.llm.token_counts import PieceCounter, with_token_counts

SHARDS = 8


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    counter = PieceCounter.from_sentencepiece(
        tokenizer_file(PIECE_MODEL, tokenizer_dir)
    )
    return with_token_counts(_read_texts(spark, data_dir), counter).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and digest of the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return with_benchmark_overlap(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, comma-separated, and its best containment score."""
    return with_licenses(
        _read_texts(spark, data_dir), TemplateIndex(load_templates())
    ).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        _count("license_matches").alias("n_matches"),
        array_max("license_matches.containment").alias("best_containment"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return with_main_text(pages, fit_shape_weights(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates."""
    return near_duplicate_classes(_read_texts(spark, data_dir))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents uniformly and return each one's shard, slot, and post-shuffle size and checksum."""
    return shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        (length(utf8_bytes()).cast("bigint") + 1).alias("size"),
        crc32(utf8_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        # Changing the shard count reassigns all rows, so grown_shard does not apply.
        lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, filter result and probability of being good prose."""
    scored = with_quality_verdicts(
        with_quality_signals(_read_texts(spark, data_dir)).drop("text")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages repeated from earlier documents, and hash the rest."""
    normalized_text = trim(regexp_replace("kept_text", r"\s{2,}+|[\t-\r]", " "))
    deduplicated = with_repeated_passages(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    tokenizer = ByteBpe.from_file(tokenizer_file(BPE_RANKS, tokenizer_dir))
    return with_round_trip(_read_texts(spark, data_dir), tokenizer).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in long repeated substrings, and hash the rest."""
    return with_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _count("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _count(array_col: str) -> Column:
    return size(array_col).cast("bigint")
