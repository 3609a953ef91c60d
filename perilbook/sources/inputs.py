"""Readers for the input tables, each a ``<name>.parquet`` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from perilbook.sources.folders import Folder

SCHEMAS = {
    "quake_polls": """
        poll_id bigint, collector string, feed string, fetched_at timestamp, payload string""",
    "alert_polls": """
        poll_id bigint, collector string, area string, fetched_at timestamp, payload string""",
    "storm_rows": """
        line_id bigint, source_file string, file_year int, file_created date,
        event_id bigint, episode_id bigint, state string, state_fips int,
        cz_type string, cz_fips int, event_type string,
        begin_date_time string, end_date_time string, magnitude double,
        deaths_direct int, deaths_indirect int, injuries_direct int, injuries_indirect int,
        damage_property string, damage_crops string, begin_lat double, begin_lon double,
        episode_narrative string, event_narrative string""",
    "state_codes": """
        state_fips string, state_abbr string, state_name string""",
    "zone_points": """
        ugc string, state_abbr string, zone_name string, latitude double, longitude double""",
    "quality_rules": """
        rule_name string, criticality string, check_function string, column_name string,
        min_limit double, max_limit double, allowed array<string>, only_event_type string""",
    "compute_usage": """
        record_id bigint, usage_date date, usage_start_time timestamp, sku_name string,
        usage_quantity double, usage_metadata struct<job_id: string, pipeline_id: string>""",
    "job_names": """
        job_id string, name string, change_time timestamp""",
    "flow_names": """
        pipeline_id string, name string, change_time timestamp""",
    "list_prices": """
        sku_name string, currency_code string, price_start_time timestamp,
        price_end_time timestamp, pricing struct<default: double>""",
}

# Schema of Spark's binaryFile source. Streaming reads must specify it explicitly.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Streams process a backlog in micro-batches of this size, so a failure only replays one batch.
BYTES_PER_BATCH = 256 * 2**30

# By default, Spark ignores files a week older than the newest, which could skip backfilled or restored files.
MAX_FILE_AGE = "365000d"

# Poll tables below this bytes-per-core threshold are repartitioned; set it to 0 to disable.
# The default is half of Spark's minimum split size.
SPREAD_POLLS_SETTING = "perilbook.polls.spreadBelowBytesPerCore"
SMALL_BYTES_PER_CORE = 2 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        Folder(spark, data_dir).pattern(f"{name}.parquet")
    )


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader for files of any age, with micro-batches limited by bytes or file count."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    # The streaming file source rejects a single file path, but accepts a glob that matches one.
    path_glob = Folder(spark, data_dir).pattern(f"{{{name}.parquet}}")
    return stream_reader(spark).schema(SCHEMAS[name]).parquet(path_glob)


def read_polls(
    spark: SparkSession, data_dir: str, name: str, as_stream: bool = False
) -> DataFrame:
    """Read a poll table, repartitioning it across all cores if below the ``SPREAD_POLLS_SETTING`` threshold.

    Spark splits input by compressed size, which understates the cost of parsing the payloads.
    """
    polls = (stream_table if as_stream else read_table)(spark, data_dir, name)
    size = Folder(spark, data_dir).size_of(f"{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    size_threshold = cores * int(
        spark.conf.get(SPREAD_POLLS_SETTING, str(SMALL_BYTES_PER_CORE))
    )
    return polls.repartition(cores, "poll_id") if size < size_threshold else polls
