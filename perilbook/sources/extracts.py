"""CSV sources: the storm extracts and the state list."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructType

from perilbook.session import estimate_sort_tasks
from perilbook.sources.folders import Folder
from perilbook.sources.inputs import SCHEMAS, stream_reader
from perilbook.sources.scratch import new_scratch_folder
from perilbook.sources.tables import LOAD_COLUMN, load_folder_name

# RFC 4180 quoting, with nothing trimmed or normalized, so that any text survives the round trip.
CSV_FORMAT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Allow multiline values, and fail on a header mismatch instead of reading columns by position.
_READ_OPTIONS = {**CSV_FORMAT, "multiLine": "true", "enforceSchema": "false"}
ANY_LINE_END_READ_OPTIONS = {
    name: value for name, value in _READ_OPTIONS.items() if name != "lineSep"
}

# Gzip is not splittable, so large extracts are staged as multiple files.
LINES_PER_FILE = 500_000

# Captures the data year and publication date at the end of an extract's file name.
_EDITION_PATTERN = r"_d(\d{4})_c(\d{8})\b"


def empty_text_as_null(lines: DataFrame) -> DataFrame:
    """Replace empty strings with null so that table input matches the CSV reader's behavior."""
    string_columns = [
        field.name for field in lines.schema if isinstance(field.dataType, StringType)
    ]
    return lines.replace("", None, string_columns)


def stage_extracts(lines: DataFrame, staging: Folder) -> None:
    """Write the lines partitioned by ``source_file``, skipping files that are already staged.

    The output is committed atomically as one load. Appending in place is unsafe: Spark would also
    commit files left behind by a killed attempt, duplicating their lines.
    """
    staging.create()
    staged = staging.spark.read.format("binaryFile").load(staging.path)
    if "source_file" in staged.columns:
        staged_names = staged.select(col("source_file").cast("string")).distinct()
        lines = lines.join(staged_names, "source_file", "left_anti")
    # Each task sorts its lines by file. Range partitioning balances tasks and gives each only a few files.
    num_tasks = max(
        estimate_sort_tasks(lines.count()),
        staging.spark.sparkContext.defaultParallelism,
    )
    writer = (
        lines.select(*line_schema().names)
        .repartitionByRange(num_tasks, "source_file", "line_id")
        .write.partitionBy("source_file")
        .options(**CSV_FORMAT, compression="gzip", maxRecordsPerFile=LINES_PER_FILE)
        .option("zlib.compress.level", "BEST_SPEED")
    )
    with staging.draft_of(
        load_folder_name(get_last_staged_load(staging) + 1)
    ) as temp_path:
        writer.csv(temp_path)


def get_last_staged_load(staging: Folder) -> int:
    """Return the latest load number, or 0 if nothing has been staged."""
    return staging.highest_number(f"{LOAD_COLUMN}=") or 0


def read_extracts(
    staging: Folder, after: int = 0, up_to: int | None = None
) -> DataFrame:
    """Read typed lines from the staged files, optionally limited to loads in ``(after, up_to]``."""
    lines = _read_staged_lines(staging.spark.read, staging).filter(
        col(LOAD_COLUMN) > after
    )
    if up_to is not None:
        lines = lines.filter(col(LOAD_COLUMN) <= up_to)
    return lines.drop(LOAD_COLUMN)


def stream_extracts(staging: Folder) -> DataFrame:
    """Stream typed lines from newly staged files."""
    return _read_staged_lines(stream_reader(staging.spark), staging).drop(LOAD_COLUMN)


def _read_staged_lines(
    reader: DataFrameReader | DataStreamReader, staging: Folder
) -> DataFrame:
    staging.create()
    schema = line_schema().add(LOAD_COLUMN, "long")
    return (
        reader.schema(schema)
        .options(**_READ_OPTIONS)
        .csv(staging.path)
        .select(*schema.names)
    )


def line_schema() -> StructType:
    """Return the schema of a storm line."""
    return StructType.fromDDL(SCHEMAS["storm_rows"])


def stage_state_list(state_codes: DataFrame) -> str:
    """Write the state codes as CSV to a new shared scratch folder and return its path."""
    path = new_scratch_folder(state_codes.sparkSession)
    state_codes.write.options(**CSV_FORMAT).csv(path)
    return path


def read_state_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the state list as strings from CSV with the header ``state_fips,state_abbr,state_name``."""
    return (
        spark.read.schema(SCHEMAS["state_codes"])
        .options(**ANY_LINE_END_READ_OPTIONS)
        .csv(path)
    )
