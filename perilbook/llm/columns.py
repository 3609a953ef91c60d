"""Build document keys and add result columns to any schema, using only built-in Spark functions."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, xxhash64

from perilbook.sources.scratch import stored

# Non-null join key, shared by rows with the same ID and text.
DOC_KEY_COLUMNS = ["doc", "variant"]


def utf8_bytes(column_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column_name).cast("string"), lit("")).cast("binary")


def document_key() -> list[Column]:
    """Build the ``DOC_KEY_COLUMNS``. Hashing the text distinguishes documents with null or duplicate IDs."""
    doc_id = col("doc_id").cast("bigint")
    return [
        coalesce(doc_id, lit(0)).alias("doc"),
        xxhash64(doc_id, utf8_bytes()).alias("variant"),
    ]


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. Using ``explode`` stops downstream filters from recomputing it."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, explode(array(struct_col)))
    field_names = df.schema[temp_name].dataType.names
    return df.withColumns({name: col(temp_name)[name] for name in field_names}).drop(
        temp_name
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Add the fields that ``build_struct`` derives from each document's result row (null if unmatched).

    ``results`` must have at most one small row per ``DOC_KEY_COLUMNS`` key. It grows with the corpus and
    takes many times its on-disk size in memory, so it is never broadcast. A shuffle hash join avoids
    sorting the texts.
    """
    temp_name = temp_column_name()
    join_condition = [
        key_col == col(temp_name)[name]
        for key_col, name in zip(document_key(), DOC_KEY_COLUMNS)
    ]
    joined = docs.join(
        results.select(struct("*").alias(temp_name)).hint("shuffle_hash"),
        join_condition,
        "left",
    )
    return with_struct_fields(joined, build_struct(col(temp_name))).drop(temp_name)


def materialize_all_columns(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with ``stored``, temporarily renaming columns so that any name is supported."""
    return stored(df.toDF(*(f"_{i}" for i in range(len(df.columns))))).toDF(*df.columns)
