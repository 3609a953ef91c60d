"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from perilbook.session import is_single_machine, tuned
from perilbook.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured in ``spark.checkpoint.dir``.

    The setting is optional only for single-machine sessions, which fall back to a temporary folder
    that is deleted on process exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = _get_local_temp_folder()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="perilbook-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/perilbook-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a new Parquet table in the shared folder and read it back.

    Unlike a checkpoint, the table supports column pruning and gives Spark size statistics.
    """
    return _materialize_as_parquet(rows, new_scratch_folder(rows.sparkSession))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits."""
    with Folder(spark, get_shared_folder(spark)).temporary_folder() as folder:
        yield lambda rows: _materialize_as_parquet(rows, f"{folder}/{uuid.uuid4().hex}")


def _materialize_as_parquet(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    # Upstream shuffle files are no longer needed once the table is written.
    with tuned(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(f"{path}/rows", compression="zstd")
    return spark.read.schema(rows.schema).parquet(Folder(spark, path).pattern("rows"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
