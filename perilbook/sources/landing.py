"""The landing zone: one JSON file per poll, partitioned by UTC date as ``<source>/raw/year=/month=/day=``.

Each file contains only the payload. Its name encodes the poll ID and fetch time, so landing a
poll again or retrying a lost task is idempotent.
"""

import sys
import uuid
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    date_format,
    format_string,
    lit,
    regexp_extract,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from perilbook.functions.documents import (
    EMPTY_STRUCT_TYPE,
    is_whole_object,
    with_json_array_field,
)
from perilbook.functions.times import utc_date
from perilbook.session import tuned, use_stream_settings
from perilbook.sources.folders import Folder, escape_glob
from perilbook.sources.inputs import BINARY_FILE_SCHEMA, stream_reader
from perilbook.sources.scratch import cached, materialize
from perilbook.sources.small_files import (
    BYTES_AT_ONCE,
    FILES_PER_PART,
    LISTING,
    arrow_reaches,
    file_system,
    in_parts,
    list_files,
    with_content,
)
from perilbook.sources.tables import LOAD_COLUMN, load_folder_name

_FILE_NAME_TEMPLATE = "poll_%d_at_%d.json"
_FILE_NAME_PATTERN = r"/poll_(-?\d+)_at_(-?\d+)\.json\z"
_DAY_PARTITION_GLOB = "year=*/month=*/day=*"
_DAY_PARTITION_PATTERN = "^year=[^/]*/month=[^/]*/day=[^/]*/"
_JSON_FILE_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.json"}
_RECEIPT_SCHEMA = (
    "source string, poll_id bigint, landed boolean, folder string, feature_count int"
)

# Key columns that identify a snapshot from ``read_snapshots``, regardless of the landing zone's location.
SNAPSHOT_KEYS = ["_name", "_fetched_at"]

# Approximate number of snapshots per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 200_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def land_snapshots(polls: DataFrame, landing: Folder) -> DataFrame:
    """Land each payload that is a single complete JSON object, and return a receipt for every poll.

    ``polls`` must have ``source``, ``poll_id``, ``fetched_at`` and ``payload`` columns. The executors
    write the files, and all writes finish before this function returns.
    """
    landed = col("is_whole")
    day_partition = date_format(
        utc_date(col("fetched_at")), "'year='yyyy'/month='MM'/day='dd"
    )
    files = with_json_array_field(
        polls, "payload", "features", EMPTY_STRUCT_TYPE
    ).select(
        "source",
        "poll_id",
        landed.alias("landed"),
        when(landed, concat_ws("/", "source", lit("raw"), day_partition)).alias(
            "folder"
        ),
        when(landed, zeroifnull(array_size("features"))).alias("feature_count"),
        format_string(_FILE_NAME_TEMPLATE, "poll_id", unix_micros("fetched_at")).alias(
            "name"
        ),
        "payload",
    )
    root = landing.qualified()
    # Each row is a whole document, so the session's usual Arrow batch size is too large here.
    arrow_settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BYTES_AT_ONCE)}
    with tuned(polls.sparkSession, arrow_settings, overrule=True):
        return materialize(
            files.mapInArrow(
                lambda batches: _write_files(batches, root), _RECEIPT_SCHEMA
            )
        )


def stream_snapshots(
    landing: Folder, source: str, manifest: Folder, ingested_paths: DataFrame
) -> DataFrame:
    """Stream the source's new snapshots as of this call, with the text in ``payload`` and lineage columns.

    Files written by other tools have no poll ID and use their modification time as the fetch time.

    The executors register each new file in a table in ``manifest``, which must be kept with the stream's
    checkpoint. The stream reads that table, so snapshot file names never pass through the driver.
    ``ingested_paths`` has the ``path`` of previously ingested files, which may not be in the manifest.
    On storage that PyArrow cannot access, Spark's file source tracks the files instead.
    """
    spark = landing.spark
    root = landing / f"{source}/raw"
    with use_stream_settings(spark):
        if arrow_reaches(root):
            _register_new_files(root, manifest, ingested_paths)
            reader = stream_reader(spark, FILES_PER_BATCH // FILES_PER_PART).schema(
                LISTING
            )
            files = with_content(
                reader.parquet(manifest.pattern(f"{LOAD_COLUMN}=*")), root
            )
        else:
            # Passing the day partitions instead of their root makes Spark list them on the executors.
            reader = stream_reader(spark, FILES_PER_BATCH)
            files = reader.load(
                root.pattern(_DAY_PARTITION_GLOB),
                "binaryFile",
                BINARY_FILE_SCHEMA,
                **_JSON_FILE_OPTIONS,
            )
    return _files_to_snapshots(files, current_timestamp().alias("_ingest_timestamp"))


def read_snapshots(
    landing: Folder, source: str, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Batch-read snapshots like ``stream_snapshots``, with the path relative to ``<source>/raw`` in ``_name``.

    ``filter_fn`` selects rows by their ``SNAPSHOT_KEYS``. When the executors list the files, only the
    selected files are opened.
    """
    root = landing / f"{source}/raw"
    root.create()
    relative_path = substring_index("path", f"/{source}/raw/", -1).alias("_name")
    if not arrow_reaches(root):
        with use_stream_settings(landing.spark):
            files = landing.spark.read.load(
                escape_glob(root.path), "binaryFile", **_JSON_FILE_OPTIONS
            )
        return filter_fn(_files_to_snapshots(files, relative_path))
    listing = _list_json_files(root)
    observation = Observation()
    filtered = filter_fn(listing.select("*", relative_path, _fetched_at())).select(
        listing.columns
    )
    selected = materialize(filtered.observe(observation, F.count("*").alias("files")))
    return _files_to_snapshots(
        with_content(in_parts(selected, observation.get["files"]), root), relative_path
    )


def _list_json_files(root: Folder) -> DataFrame:
    return list_files(root, levels=len(_DAY_PARTITION_GLOB.split("/"))).filter(
        col("name").endswith(".json")
    )


def _register_new_files(
    root: Folder, manifest: Folder, ingested_paths: DataFrame
) -> None:
    """Add files that are not yet registered or ingested to the manifest as one atomic load."""
    manifest.create()
    registered = root.spark.read.schema(LISTING).parquet(escape_glob(manifest.path))
    # Use a sort-merge join, since a broadcast would collect the known paths on the driver.
    known_paths = registered.select("path").union(ingested_paths).hint("merge")
    listing = _list_json_files(root).filter(col("name").rlike(_DAY_PARTITION_PATTERN))
    with cached(
        listing.join(known_paths, "path", "left_anti").select(listing.columns)
    ) as new_files:
        if count := new_files.count():
            with manifest.draft_of(
                load_folder_name((manifest.highest_number(f"{LOAD_COLUMN}=") or 0) + 1)
            ) as temp_path:
                in_parts(new_files, count).write.parquet(temp_path)


def _extract_name_part(group_index: int) -> Column:
    return regexp_extract("path", _FILE_NAME_PATTERN, group_index).try_cast("bigint")


def _fetched_at() -> Column:
    return coalesce(timestamp_micros(_extract_name_part(2)), "modificationTime").alias(
        "_fetched_at"
    )


def _files_to_snapshots(files: DataFrame, extra_column: Column) -> DataFrame:
    snapshots = files.select(
        _extract_name_part(1).alias("_poll_id"),
        _fetched_at(),
        col("path").alias("_ingest_file"),
        extra_column,
        col("content").cast("string").alias("payload"),
    )
    # Polls are validated when they are landed, so only files without a poll ID need JSON validation.
    return snapshots.filter(
        col("_poll_id").isNotNull() | is_whole_object(col("payload"))
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = file_system(root)
    ensure_dir = cache(fs.create_dir)
    for batch in batches:
        for poll, payload in zip(
            batch.select(["landed", "folder", "name"]).to_pylist(), batch["payload"]
        ):
            folder = f"{base_path}/{poll['folder']}"
            # Spark ignores files whose names start with a dot.
            temp_path = f"{folder}/.{uuid.uuid4().hex}"
            final_path = f"{folder}/{poll['name']}"
            if poll["landed"] and not fs.get_file_info(final_path).is_file:
                ensure_dir(folder)
                with fs.open_output_stream(temp_path, compression=None) as file:
                    file.write(payload.as_buffer())
                fs.move(temp_path, final_path)
        yield batch.drop_columns(["name", "payload"])
