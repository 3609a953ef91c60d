"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Every stage takes a SparkSession, the previous stage's output and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from perilbook.llm.byte_bpe import ByteBpe, with_token_ids
from perilbook.llm.decontamination import drop_contaminated
from perilbook.llm.inputs import BPE_RANKS, read_corpus_table, tokenizer_file
from perilbook.llm.near_duplicates import drop_near_duplicates
from perilbook.llm.quality import drop_low_quality
from perilbook.llm.repeated_passages import drop_repeated_passages
from perilbook.sources.scratch import stored, working_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Null, empty and very short texts are dropped."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id (nulls last) in each cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, drop documents left empty and recompute ``n_chars``."""
    return drop_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    return with_token_ids(docs, ByteBpe.from_file(tokenizer_file(BPE_RANKS))).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with working_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
