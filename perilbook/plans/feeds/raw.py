"""Raw feed tables: one row per snapshot, with lineage columns and a column for every JSON field."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    explode,
    flatten,
    lit,
    map_filter,
    map_keys,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from perilbook.functions.columns import true_condition_names
from perilbook.functions.documents import (
    EMPTY_STRUCT_TYPE,
    parse_json_document,
    parse_json_array_field,
)
from perilbook.operators.schema_growth import RESCUED_COLUMN
from perilbook.plans.feeds.cleaning import Feed

# Columns added during ingestion rather than parsed from the documents.
LINEAGE_COLUMNS = {
    "_poll_id": "bigint",
    "_fetched_at": "timestamp",
    "_ingest_file": "string",
    "_ingest_timestamp": "timestamp",
    RESCUED_COLUMN: "string",
}


def declared_schema(feed: Feed) -> str:
    """Return a raw table's initial DDL schema, which does not depend on its first snapshots."""
    columns = LINEAGE_COLUMNS | {"features": f"array<{feed.feature_type}>"}
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def document_schema(raw_schema: StructType) -> StructType:
    """Return a raw table's schema without the lineage columns."""
    return StructType(
        [field for field in raw_schema if field.name not in LINEAGE_COLUMNS]
    )


def extract_raw_documents(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Convert raw rows with the ``declared_schema`` to the input format of the cleaning step.

    Rescued documents are parsed from their JSON text, since their columns omit values that did not
    match the schema.
    """
    rescued_features = parse_json_array_field(
        col(RESCUED_COLUMN), "features", feed.feature_type
    )
    return raw_df.select(
        col("_poll_id").alias("poll_id"),
        col("_fetched_at").alias("fetched_at"),
        "_ingest_timestamp",
        coalesce(rescued_features, "features").alias("features"),
    )


def feature_count() -> Column:
    """Return the number of elements in a raw row's ``features``."""
    rescued_features = parse_json_array_field(
        col(RESCUED_COLUMN), "features", EMPTY_STRUCT_TYPE
    )
    return coalesce(array_size(rescued_features), array_size("features"), lit(0))


def profile_fields(raw_df: DataFrame) -> DataFrame:
    """Return the non-null count and first-seen time of each document field and feature property."""
    document_fields = document_schema(raw_df.schema).names
    properties = (
        raw_df.schema["features"].dataType.elementType["properties"].dataType.names
    )
    rescued = col(RESCUED_COLUMN)

    rescued_features = parse_json_array_field(
        rescued, "features", "struct<properties: map<string, string>>"
    )
    populated_fields = when(
        rescued.isNull(), _non_null_fields(struct("*"), document_fields)
    ).otherwise(_non_null_keys(parse_json_document(rescued, "map<string, string>")))
    populated_properties = when(
        rescued.isNull(),
        transform("features.properties", lambda x: _non_null_fields(x, properties)),
    ).otherwise(transform(rescued_features["properties"], _non_null_keys))

    fields_by_level = raw_df.select(
        "_fetched_at",
        populated_fields.alias("document"),
        flatten(populated_properties).alias("properties"),
    )
    return (
        fields_by_level.unpivot(
            "_fetched_at", ["document", "properties"], "level", "fields"
        )
        .withColumn("field", explode("fields"))
        .groupBy("level", "field")
        .agg(
            count("*").alias("filled_count"),
            F.min("_fetched_at").alias("first_fetched_at"),
        )
    )


def _non_null_fields(record: Column, names: Sequence[str]) -> Column:
    return true_condition_names({name: record[name].isNotNull() for name in names})


def _non_null_keys(entries: Column) -> Column:
    keys = map_keys(map_filter(entries, lambda _, value: value.isNotNull()))
    return coalesce(keys, array())
