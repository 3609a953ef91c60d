"""Read storm extracts in the publisher's original format, named like ``*_d2023_c20240315.csv.gz``.

These files have no line IDs, and their columns and column order vary between editions.
"""

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    regexp_extract,
    replace,
    row_number,
    shiftleft,
    substring_index,
    try_to_date,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from perilbook.operators.keyed import union_by_name
from perilbook.sources.extracts import (
    ANY_LINE_END_READ_OPTIONS,
    empty_text_as_null,
    line_schema,
)
from perilbook.sources.folders import Folder, escape_glob
from perilbook.sources.inputs import BINARY_FILE_SCHEMA, stream_reader
from perilbook.sources.tables import create_empty_df

# Captures the data year and publication date from the end of an extract's file name.
_EDITION_PATTERN = r"_d(\d{4})_c(\d{8})\b"

_CSV_FILE_OPTIONS = {"pathGlobFilter": "*.{csv,csv.gz}"}

_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
_WHOLE_NUMBER_PATTERN = r"^\s*([+-]?\d+)(\.0*)?\s*\z"

Headers = tuple[str, ...]


def list_published_files(
    folder: Folder, known: DataFrame | None = None
) -> dict[Headers, list[str]]:
    """List the folder's CSV paths grouped by headers, skipping any whose ``source_file`` is in ``known``."""
    files = _with_source_file(
        folder.spark.read.load(
            escape_glob(folder.path), "binaryFile", **_CSV_FILE_OPTIONS
        )
    )
    if known is not None:
        files = files.join(
            known.select("source_file").distinct(), "source_file", "left_anti"
        )
    return group_by_headers(folder, files)


def stream_published_files(folder: Folder) -> DataFrame:
    """Stream the names and paths of the folder's new CSV files. Pass each micro-batch to ``group_by_headers``."""
    reader = stream_reader(folder.spark)
    return _with_source_file(
        reader.load(
            folder.pattern("*"), "binaryFile", BINARY_FILE_SCHEMA, **_CSV_FILE_OPTIONS
        )
    )


def group_by_headers(folder: Folder, files: DataFrame) -> dict[Headers, list[str]]:
    """Group file paths by their header row, skipping files that have none."""
    paths_by_headers = defaultdict(list)
    for file in sorted(files.collect()):
        if header_line := folder.first_line(file.source_file):
            (headers,) = csv.reader([header_line.removeprefix("\N{BYTE ORDER MARK}")])
            paths_by_headers[tuple(headers)].append(file.path)
    return paths_by_headers


def read_published_extracts(
    spark: SparkSession,
    paths_by_headers: Mapping[Headers, Sequence[str]],
    declared: StructType | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read the files from ``list_published_files`` and union them by lowercased column name.

    Empty strings become null. Columns in ``declared`` (the storm line schema by default) are cast to their
    declared types, with ``3.0`` accepted as an integer. Values that fail to parse become null and are listed
    in ``unreadable``, e.g. ``state_fips=abc``. Other columns remain strings or, with ``infer_types``, get the
    narrowest type that fits all their values.

    ``line_no`` is the 1-based record number within a file. ``line_id`` depends only on it and the file name.
    """
    empty_df = create_empty_df(spark, "source_file string, line_no bigint")
    records = empty_text_as_null(
        union_by_name(
            [
                empty_df,
                *(
                    _read_raw_records(spark, *group)
                    for group in paths_by_headers.items()
                ),
            ]
        )
    )
    file_name = col("source_file")
    publication_date = try_to_date(
        regexp_extract(file_name, _EDITION_PATTERN, 2), "yyyyMMdd"
    )
    lineage = {
        "line_id": shiftleft(pmod(xxhash64(file_name), lit(2**31)), 32)
        + col("line_no"),
        "source_file": file_name,
        "line_no": col("line_no"),
        "file_year": regexp_extract(file_name, _EDITION_PATTERN, 1).try_cast("int"),
        "file_created": publication_date,
    }
    raw_cols = {
        column: records[f"`{column}`"]
        for column in records.columns
        if column not in lineage
    }
    schema = line_schema() if declared is None else declared
    types = {
        field.name: field.dataType for field in schema if field.name not in lineage
    }
    undeclared_cols = {
        column: text for column, text in raw_cols.items() if column not in types
    }
    types |= (
        _infer_column_types(records, undeclared_cols)
        if infer_types
        else dict.fromkeys(undeclared_cols, StringType())
    )

    raw_cols = dict.fromkeys(types, lit(None).cast("string")) | raw_cols
    typed_cols = {
        column: _cast_text(raw_cols[column], data_type)
        for column, data_type in types.items()
    }
    parse_errors = [
        when(typed_cols[key].isNull(), concat(lit(f"{key}="), raw_cols[key]))
        for key in types
    ]
    columns = (
        lineage
        | typed_cols
        | {"unreadable": nullif(concat_ws(",", *parse_errors), lit(""))}
    )
    return records.select(*(value.alias(column) for column, value in columns.items()))


def _with_source_file(files: DataFrame) -> DataFrame:
    return files.select(substring_index("path", "/", -1).alias("source_file"), "path")


def _read_raw_records(
    spark: SparkSession, headers: Headers, paths: Sequence[str]
) -> DataFrame:
    """Read files with identical headers and number their records. Each file is read in order by one task."""
    schema = StructType([StructField(header, StringType()) for header in headers])
    raw_df = (
        spark.read.schema(schema)
        .options(**ANY_LINE_END_READ_OPTIONS)
        .csv([escape_glob(path) for path in paths])
    )
    lineage = {
        "source_file": url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))),
        "line_no": monotonically_increasing_id(),
    }
    columns = {
        header.lower(): raw_df[f"`{header}`"] for header in raw_df.columns
    } | lineage
    records = raw_df.select(*(value.alias(name) for name, value in columns.items()))
    file_window = Window.partitionBy("source_file").orderBy("line_no")
    return records.withColumn("line_no", row_number().over(file_window))


def _cast_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return nullif(regexp_extract(text, _WHOLE_NUMBER_PATTERN, 1), lit("")).try_cast(
            data_type
        )
    if isinstance(data_type, DoubleType):
        return when(text.rlike(_NUMBER_PATTERN), text).try_cast(data_type)
    return text.try_cast(data_type)


def _infer_column_types(
    records: DataFrame, raw_cols: Mapping[str, Column]
) -> dict[str, DataType]:
    """Infer column types in a single pass. ``3.0`` is inferred as a double, and all-null columns as strings."""
    candidate_types = [IntegerType(), LongType(), DoubleType(), StringType()]

    def narrowest_type_rank(text: Column) -> Column:
        long_value = when(text.rlike(r"^[+-]?\d+\z"), text).try_cast("bigint")
        return (
            when(long_value.between(-(2**31), 2**31 - 1), 0)
            .when(long_value.isNotNull(), 1)
            .when(text.rlike(_NUMBER_PATTERN) & ~text.rlike(r"\s"), 2)
            .when(text.isNotNull(), 3)
        )

    max_ranks = records.agg(
        count("*"), *(F.max(narrowest_type_rank(text)) for text in raw_cols.values())
    ).first()[1:]
    return {
        column: candidate_types[-1 if rank is None else rank]
        for column, rank in zip(raw_cols, max_ranks)
    }
