"""Input locations for the corpus tables and tokenizer vocabularies."""

import os

from pyspark.sql import DataFrame, SparkSession

from perilbook.sources.folders import Folder

PIECE_MODEL = "piece_bpe_32k.model"
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``benchmark`` or ``pages`` from ``<table_name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(Folder(spark, data_dir).pattern(f"{table_name}.parquet"))


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
