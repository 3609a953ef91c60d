"""Spark session tuning for the jobs. These settings do not affect results."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

STREAM_SETTINGS = {
    # Streaming state grows with the history, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each stream runs in a cloned session. Disabling isolation lets them share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}

SETTINGS = STREAM_SETTINGS | {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Target number of wide rows per sort task. Spark sizes tasks by compressed bytes, understating memory use.
ROWS_PER_SORT = 150_000

# Streams run concurrently, so settings are reference-counted and restored when the last context exits.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("perilbook").config(
        map={**SETTINGS, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all executors run on this machine."""
    return spark.sparkContext.master.startswith("local")


def use_stream_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the file streaming settings that the session has not already set."""
    return tuned(spark, STREAM_SETTINGS | _get_parallelism_settings(spark))


def estimate_sort_tasks(rows: int) -> int:
    """Estimate how many tasks are needed to sort the given number of wide rows."""
    return rows // ROWS_PER_SORT + 1


def tuned_for_sorting(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Temporarily size scan and shuffle partitions using ``estimate_sort_tasks`` and limit AQE coalescing."""
    num_tasks = estimate_sort_tasks(rows)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        # This is also the minimum split size, and the 4 MB default can hold too many rows.
        "spark.sql.files.openCostInBytes": "65536",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            max(num_tasks, shuffle_partitions)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    return tuned(
        spark, settings if num_tasks > spark.sparkContext.defaultParallelism else {}
    )


@contextmanager
def tuned(
    spark: SparkSession, settings: Mapping[str, str], overrule: bool = False
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that the session has not already set.

    With ``overrule``, also override existing session values and restore them on exit.
    """
    with _settings_lock:
        current = {key: spark.conf.get(key, None) for key in settings}
        managed_keys = [
            key
            for key in settings
            if overrule or _setting_ref_counts[spark, key] or current[key] is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _original_settings.setdefault((spark, key), current[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    _restore_setting(spark, key)


def _restore_setting(spark: SparkSession, key: str) -> None:
    if (value := _original_settings.pop((spark, key))) is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


def _get_parallelism_settings(spark: SparkSession) -> dict[str, str]:
    cores = spark.sparkContext.defaultParallelism
    # A cluster may still be scaling up, so use at least Spark's default number of tasks.
    num_tasks = str(cores if is_single_machine(spark) else max(cores, 200))
    return {
        # Each partition has its own state store, and AQE does not coalesce small streaming partitions.
        "spark.sql.shuffle.partitions": num_tasks,
        # By default, Spark runs one listing task per file and reads at most 32 files per task.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks,
        "spark.sql.sources.ignoreDataLocality": "true",
        "spark.sql.files.openCostInBytes": "65536",
    }
