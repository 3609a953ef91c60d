"""Strict parsing of JSON string columns.

Spark's parsers ignore trailing content after the first JSON value. To check that a string is exactly
one complete document, it is wrapped as the first element of an array, followed by a sentinel
that the parser reaches only if there is no other content. The wrapper's field names are random, so input
data cannot spoof it.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, transform, when
from pyspark.sql.types import DataType

# The type for elements that are only counted; the parser skips their content.
EMPTY_STRUCT_TYPE = "struct<>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_VALUES, _MARKER = (f"frame_{uuid.uuid4().hex}" for _ in range(2))


def parse_json_document(text: Column, schema: DataType | str, **options: str) -> Column:
    """Parse standard JSON. Values that do not match their field's type become null."""
    return from_json(text, schema, {**_STRICT_JSON_OPTIONS, **options})


def is_whole_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object. Never returns null."""
    return (
        text.rlike(r"^\s*\{") & _reached_sentinel(_parse_with_sentinel(text))
    ).eqNullSafe(True)


def parse_json_array_field(text: Column, field: str, element_type: str) -> Column:
    """Parse the array ``field`` element by element, so a malformed element does not affect the others."""
    elements = parse_json_document(text, f"{field} array<string>")[field]
    return transform(
        elements, lambda element: parse_json_document(element, element_type)
    )


def with_json_array_field(
    df: DataFrame, text: str, field: str, element_type: str
) -> DataFrame:
    """Add an ``is_whole`` validity flag and, for valid JSON documents, the parsed array ``field``.

    Most rows are parsed once. The parser recovers from type mismatches and some syntax errors in the
    same way, so only rows flagged as corrupt records are reparsed to tell the two apart.
    """
    parsed = col("_framed")
    is_whole = col("is_whole")
    matches_schema = parsed["misfit"].isNull()
    document = get(parsed[_VALUES], 0)
    is_fully_parsed = (_reached_sentinel(parsed) & document.isNotNull()).eqNullSafe(
        True
    )
    elements = when(matches_schema, document[field]).otherwise(
        parse_json_array_field(col(text), field, element_type)
    )
    return (
        df.withColumn(
            "_framed", _parse_with_sentinel(col(text), f"{field} array<{element_type}>")
        )
        .withColumn(
            "is_whole",
            when(matches_schema, is_fully_parsed).otherwise(is_whole_object(col(text))),
        )
        .withColumn(field, when(is_whole, elements))
        .drop("_framed")
    )


def _parse_with_sentinel(text: Column, *fields: str) -> Column:
    wrapped_json = concat(
        lit(f'{{"{_VALUES}":['), text, lit(f',{{"{_MARKER}":true}}]}}')
    )
    fields_ddl = ", ".join([*fields, f"{_MARKER} boolean"])
    schema = f"{_VALUES} array<struct<{fields_ddl}>>, misfit string"
    return parse_json_document(wrapped_json, schema, columnNameOfCorruptRecord="misfit")


def _reached_sentinel(parsed: Column) -> Column:
    """Check that the sentinel is the second element. It is always last, so exactly one value precedes it."""
    return get(parsed[_VALUES], 1)[_MARKER]
