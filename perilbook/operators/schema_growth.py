"""Schema inference and evolution for JSON documents whose fields are not all known in advance.

Evolution is additive: a field keeps its original type, so that older files stay readable. A
document with data that does not fit the schema is also preserved in full in ``_rescued``.
"""

import json
import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, schema_of_variant_agg, try_parse_json, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from perilbook.functions.columns import any_of
from perilbook.functions.documents import parse_json_document

RESCUED_COLUMN = "_rescued"

# A field inferred as an integer may later get fractional values. Unlike a double, this decimal also
# represents every 64-bit ID exactly.
_INFERRED_INTEGER_TYPE = DecimalType(38, 18)


def infer_schema(documents: DataFrame, json_col: str) -> StructType:
    """Infer a schema from all documents. A field with mixed types is inferred as a variant."""
    variant_schema = documents.agg(
        schema_of_variant_agg(try_parse_json(json_col))
    ).first()[0]
    ddl = re.sub(
        r"(`(?:[^`]|``)*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    schema = DataType.fromDDL(ddl)
    return schema if isinstance(schema, StructType) else StructType()


def merge_schemas(
    existing_schema: StructType,
    inferred_schema: StructType,
    reserved: Collection[str] = (),
) -> tuple[StructType, set[str]]:
    """Recursively merge the inferred fields into the existing schema.

    Also returns the field names that were rejected because they are reserved or differ from a sibling
    only in case, which a stored table cannot distinguish.
    """
    rejected_fields: set[str] = set()

    def merge_types(old: DataType | None, new: DataType) -> DataType:
        if isinstance(new, StructType) and isinstance(old, StructType | None):
            merged = merge_fields(old or StructType(), new, ())
            return merged if merged.fields else StringType()
        if isinstance(new, ArrayType) and isinstance(old, ArrayType | None):
            return ArrayType(merge_types(old and old.elementType, new.elementType))
        if old is not None:
            return old
        if isinstance(new, DecimalType):
            return DoubleType()
        if isinstance(new, IntegralType):
            return _INFERRED_INTEGER_TYPE
        # A string can hold any JSON value, so it is the fallback for mixed or unknown types.
        return StringType() if isinstance(new, VariantType | NullType) else new

    def merge_fields(
        old: StructType, new: StructType, reserved_names: Collection[str]
    ) -> StructType:
        types = {field.name: field.dataType for field in old}
        for field in new:
            if isinstance(field.dataType, NullType):
                continue
            if field.name in types or field.name.lower() not in map(
                str.lower, [*types, *reserved_names]
            ):
                types[field.name] = merge_types(types.get(field.name), field.dataType)
            else:
                rejected_fields.add(field.name)
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )

    return merge_fields(existing_schema, inferred_schema, reserved), rejected_fields


def with_typed_columns(
    documents: DataFrame, json_col: str, existing_schema: StructType
) -> DataFrame:
    """Replace the JSON column with the existing schema's columns, newly inferred ones, and ``_rescued``."""
    other_cols = [name for name in documents.columns if name != json_col]
    schema, rejected_fields = merge_schemas(
        existing_schema,
        infer_schema(documents, json_col),
        [*other_cols, RESCUED_COLUMN],
    )
    return parse_into_columns(documents, json_col, schema, rejected_fields)


def parse_into_columns(
    documents: DataFrame,
    json_col: str,
    schema: StructType,
    rejected_fields: Collection[str] = (),
) -> DataFrame:
    """Like ``with_typed_columns``, but for a fixed schema. Documents with a rejected field are rescued."""
    other_cols = [name for name in documents.columns if name != json_col]
    parse_schema = StructType([*schema, StructField(RESCUED_COLUMN, StringType())])
    parsed = parse_json_document(
        col(json_col), parse_schema, columnNameOfCorruptRecord=RESCUED_COLUMN
    )
    fields = col("_parsed")
    needs_rescue = fields[RESCUED_COLUMN].isNotNull() | _contains_any_field(
        col(json_col), rejected_fields
    )
    return documents.withColumn("_parsed", parsed).select(
        *other_cols,
        when(needs_rescue, col(json_col)).alias(RESCUED_COLUMN),
        *(fields[name].alias(name) for name in schema.names),
    )


def _contains_any_field(json_text: Column, names: Collection[str]) -> Column:
    encoded_names = {
        json.dumps(name, ensure_ascii=escaped)
        for name in names
        for escaped in (False, True)
    }
    return any_of(
        json_text.contains(encoded_name) for encoded_name in sorted(encoded_names)
    )
