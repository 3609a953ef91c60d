"""Load the publisher's files with schema inference and profile their columns."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from perilbook.sources.folders import Folder
from perilbook.sources.published import list_published_files, read_published_extracts
from perilbook.sources.tables import VersionedTable

_COLUMN_PROFILE_SCHEMA = """array<struct<
    column_name: string, data_type: string, files: bigint, filled: bigint,
    min_value: double, max_value: double
>>"""


def write_with_inferred_schema(source_dir: Folder, table: VersionedTable) -> None:
    """Overwrite the table with the records from all files, storing each header's file count as metadata."""
    files = list_published_files(source_dir)
    df = read_published_extracts(
        source_dir.spark, files, declared=StructType(), infer_types=True
    )
    table.replace(
        df,
        Counter(
            name for headers, paths in files.items() for name in headers * len(paths)
        ),
    )


def profile_columns(table: VersionedTable) -> DataFrame:
    """Return each source column's data type, file count and non-null count, plus min/max for ints and doubles."""
    df = table.read()
    dtypes, profiles = dict(df.dtypes), []
    for header, file_count in table.notes().items():
        column = df[f"`{header.lower()}`"]
        dtype = dtypes[header.lower()]
        numeric_col = (column if dtype in ("int", "double") else lit(None)).cast(
            "double"
        )
        metadata_cols = map(lit, (header, dtype, file_count))
        profiles.append(
            struct(
                *metadata_cols, count(column), F.min(numeric_col), F.max(numeric_col)
            )
        )
    return df.agg(
        count("*"), array(*profiles).cast(_COLUMN_PROFILE_SCHEMA).alias("all")
    ).select(inline("all"))
