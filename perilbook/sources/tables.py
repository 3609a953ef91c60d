"""Parquet tables with atomic commits, so a failed job never exposes a partial write.

Each change is written to a new folder and committed with a single rename. Files are never
overwritten or deleted, so a DataFrame sees a snapshot of the table as of the time it was read. Each
table supports one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, struct
from pyspark.sql.types import StructType

from perilbook.operators.keyed import (
    materialize_lookup,
    latest_per_key,
    union_by_name,
    upsert_rows,
)
from perilbook.sources.folders import Folder
from perilbook.sources.inputs import stream_reader
from perilbook.sources.scratch import materialize

log = logging.getLogger(__name__)

LOAD_COLUMN = "_load"
PARTITION = "_partition"
_VERSION_PREFIX = "_version-"

# Returned by ``AppendTable.last_load`` when the table has no loads. Valid load IDs are non-negative.
NO_LOAD = -1

# Tasks read whole row groups, so small row groups let a job read a load with as much parallelism as it needs.
ROWS_PER_GROUP = 50_000

# A version's commit metadata, or a callable that returns it after the data is written.
Notes = Mapping | Callable[[], Mapping] | None


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def load_folder_name(load_id: int) -> str:
    """Return a load's Hive-style partition folder name, zero-padded to sort numerically."""
    return f"{LOAD_COLUMN}={load_id:010d}"


def _version_file_name(number: int) -> str:
    return f"{_VERSION_PREFIX}{number:010d}"


class AppendTable:
    """An append-only table of numbered loads, each written at most once.

    ``template`` returns a DataFrame that defines the schema before the first load. Later loads may add
    columns, which are null in older rows, or omit columns, which are filled with nulls.
    """

    def __init__(self, folder: Folder, template: Callable[[], DataFrame]):
        self.folder = folder
        self.template = template

    def loads(self) -> list[int]:
        """Return the committed load IDs in ascending order."""
        return self.folder.numbers(f"{LOAD_COLUMN}=")

    def last_load(self) -> int:
        """Return the highest load ID, or ``NO_LOAD`` if there are no loads."""
        load_id = self.folder.highest_number(f"{LOAD_COLUMN}=")
        return NO_LOAD if load_id is None else load_id

    def schema(self) -> StructType:
        """Return the schema of the latest load, or the template's if there are no loads."""
        load_id = self.last_load()
        if load_id == NO_LOAD:
            return self.template().schema
        return StructType.fromJson(
            json.loads(
                self.folder.read_text(f"{load_folder_name(load_id)}/_schema.json")
            )
        )

    def origin(self, load_id: int) -> str | None:
        """Return the origin recorded by the load's writer, if any."""
        origin_file = f"{load_folder_name(load_id)}/_origin"
        return (
            self.folder.read_text(origin_file)
            if self.folder.holds(origin_file)
            else None
        )

    def append(self, df: DataFrame, load_id: int, origin: str | None = None) -> None:
        """Append ``df`` as the given load. Retrying a committed load with the same ``origin`` is a no-op."""
        if self.folder.holds(load_folder_name(load_id)):
            if self.origin(load_id) != origin:
                raise FileExistsError(
                    f"load {load_id} of {self.folder.path} came from {self.origin(load_id)}, not from {origin}; "
                    "keep or reset a table and its checkpoint together"
                )
            log.info("%s already has load %d", self.folder.path, load_id)
            return
        if self.last_load() != NO_LOAD and not set(self.schema().names) <= set(
            df.columns
        ):
            df = union_by_name([create_empty_df(df.sparkSession, self.schema()), df])
        with self.folder.draft_of(load_folder_name(load_id)) as staging_path:
            df.write.option("parquet.block.row.count.limit", ROWS_PER_GROUP).parquet(
                staging_path
            )
            Folder(self.folder.spark, staging_path).write_text(
                "_schema.json", df.schema.json()
            )
            if origin is not None:
                Folder(self.folder.spark, staging_path).write_text("_origin", origin)
        log.info("%s got load %d", self.folder.path, load_id)

    def read(self, after: int = NO_LOAD, up_to: int | None = None) -> DataFrame:
        """Read all loads, or only those with IDs in the range ``(after, up_to]``."""
        self.folder.create()
        df = self.folder.spark.read.schema(_with_load_column(self.schema())).parquet(
            self.folder.path
        )
        if up_to is not None:
            df = df.filter(col(LOAD_COLUMN) <= up_to)
        return df.filter(col(LOAD_COLUMN) > after).drop(LOAD_COLUMN)

    def stream(self) -> DataFrame:
        """Stream new loads using the template's schema. Columns added later are ignored."""
        self.folder.create()
        reader = stream_reader(self.folder.spark).schema(
            _with_load_column(self.template().schema)
        )
        return reader.parquet(self.folder.path).drop(LOAD_COLUMN)


def _with_load_column(schema: StructType) -> StructType:
    return StructType(list(schema)).add(LOAD_COLUMN, "long")


@dataclass(frozen=True)
class Version:
    """A ``VersionedTable`` snapshot: its schema, partition folders and commit metadata (``notes``)."""

    number: int
    schema: dict
    folders: dict[str, str]
    notes: dict


class VersionedTable:
    """A table that can be overwritten in full or by partition, using a single integer partition column.

    Each version has a small manifest file listing its folders. Jobs record their progress in the
    manifest's ``notes``, so progress and data are committed atomically.

    With ``compact``, rows are rebalanced by partition before writing. This produces few files while still
    splitting large partitions across tasks. Disable it for large tables to avoid the shuffle.
    """

    def __init__(
        self, folder: Folder, partition_by: str | None = None, compact: bool = True
    ):
        self.folder = folder
        self.partition_by = partition_by
        self.compact = compact

    def version(self, number: int | None = None) -> Version | None:
        """Return the given version (the current one by default), or ``None`` before the first write."""
        number = number or self.folder.highest_number(_VERSION_PREFIX)
        if number is None:
            return None
        return Version(**json.loads(self.folder.read_text(_version_file_name(number))))

    def current(self) -> Version:
        """Return the current version, raising ``FileNotFoundError`` if the table does not exist."""
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        return version

    def partitions(self) -> list[int]:
        """Return the non-empty partitions in ascending order."""
        return sorted(map(int, self.current().folders))

    def partitions_changed(
        self, since: Version | None, until: Version | None = None
    ) -> list[int]:
        """Return the partitions added, rewritten or removed between ``since`` and ``until`` (default: current)."""
        old_folders, new_folders = (
            version.folders if version else {}
            for version in (since, until or self.version())
        )
        return sorted(
            int(key)
            for key in old_folders | new_folders
            if old_folders.get(key) != new_folders.get(key)
        )

    def superseded_folders(self) -> list[str]:
        """Return folders referenced only by older versions. They are safe to delete once no query is reading them."""
        versions = [
            self.version(number) for number in self.folder.numbers(_VERSION_PREFIX)
        ]
        all_paths = {path for version in versions for path in version.folders.values()}
        current_paths = set(versions[-1].folders.values()) if versions else set()
        return [
            f"{self.folder.path}/{path}"
            for path in sorted(all_paths - current_paths)
            if self.folder.holds(path)
        ]

    def notes(self) -> dict:
        """Return the commit metadata of the current version."""
        current = self.version()
        return current.notes if current else {}

    def read(
        self, version: Version | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given or current version, optionally limited to the listed partitions."""
        version = version or self.current()
        spark = self.folder.spark
        schema = StructType.fromJson(version.schema)
        selected_partitions = (
            version.folders.keys() if partitions is None else set(map(str, partitions))
        )
        paths = [
            f"{self.folder.path}/{path}"
            for key, path in version.folders.items()
            if key in selected_partitions
        ]
        if not paths:
            return create_empty_df(spark, schema)
        df = (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        return df.select(*(f"`{name}`" for name in schema.names))

    def replace(self, df: DataFrame, notes: Notes = None) -> None:
        """Overwrite the entire table, including its schema."""
        self._commit(df, {}, self.version(), notes)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[int], notes: Mapping | None = None
    ) -> None:
        """Overwrite the listed partitions with ``df``, dropping any that end up empty.

        The existing commit metadata is retained unless new ``notes`` are provided.
        """
        current = self.version()
        replaced_partitions = set(map(str, partitions))
        current_folders = current.folders if current else {}
        kept = {
            key: path
            for key, path in current_folders.items()
            if key not in replaced_partitions
        }
        self._commit(df, kept, current, notes or self.notes())

    def _commit(
        self,
        df: DataFrame,
        kept: dict[str, str],
        base_version: Version | None,
        notes: Notes,
    ) -> None:
        written = self._write(df)
        if conflicting_partitions := written.keys() & kept.keys():
            raise ValueError(
                f"rows fall into partitions that were not listed: {sorted(conflicting_partitions)}"
            )
        number = base_version.number + 1 if base_version else 1
        notes = notes() if callable(notes) else notes
        version = Version(
            number, df.schema.jsonValue(), kept | written, dict(notes or {})
        )
        self.folder.write_text(_version_file_name(number), json.dumps(asdict(version)))
        log.info(
            "%s is at version %d, keeping %d partitions",
            self.folder.path,
            number,
            len(kept),
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        folder_name = f"_write=w{uuid.uuid4().hex}"
        target = self.folder / folder_name
        partition_col = self.partition_by
        if partition_col is None:
            df.write.parquet(target.path)
            return {"all": folder_name}
        output_df = df.hint("rebalance", partition_col) if self.compact else df
        output_df.write.partitionBy(partition_col).parquet(target.path)
        return {
            str(value): f"{folder_name}/{partition_col}={value}"
            for value in target.numbers(f"{partition_col}=")
        }


class KeyedTable(VersionedTable):
    """A table with one row per key, where upserts rewrite only the affected partitions.

    ``partition`` must be an integer expression derived from the key, with bounded cardinality.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        partition: Column,
        compact: bool = True,
    ):
        super().__init__(folder, PARTITION, compact)
        self.keys = list(keys)
        self._partition = partition

    def replace(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Overwrite the entire table. Keys in ``df`` must be unique."""
        super().replace(df.withColumn(PARTITION, self._partition), notes)

    def upsert(
        self, df: DataFrame, notes: Mapping | None = None, keep: Column | None = None
    ) -> None:
        """Insert new keys and overwrite all columns of existing ones, creating the table if needed.

        Keys in ``df`` must be unique. Rows that fail the ``keep`` predicate are treated as deletes.
        """
        keep = lit(True) if keep is None else keep
        if self.version() is None:
            self.replace(df.filter(keep), notes)
            return
        changes = materialize(self._changes(df.withColumn(PARTITION, self._partition)))
        partitions = (
            changes.select(explode(array(PARTITION, "_leaves"))).dropna().distinct()
        )
        affected_partitions = [row[0] for row in partitions.collect()]
        if affected_partitions or notes:
            merged = upsert_rows(
                self.read(partitions=affected_partitions),
                changes.drop("_leaves"),
                self.keys,
            )
            self.replace_partitions(merged.filter(keep), affected_partitions, notes)

    def _changes(self, incoming: DataFrame) -> DataFrame:
        """Return the rows to apply, with each key's previous partition, if any, in ``_leaves``."""
        return incoming.withColumn("_leaves", col(PARTITION))


class LatestTable(KeyedTable):
    """A keyed table that keeps the latest row per key, ordered by the ``newest_by`` columns.

    Upserts are order-independent and idempotent: replaying one writes nothing. Keys must be non-null.
    ``partition`` may be derived from any columns, so a key can move between partitions.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        partition: Column,
        newest_by: Sequence[str],
    ):
        super().__init__(folder, keys, partition, compact=False)
        self._newest_by = newest_by

    def upsert(
        self, df: DataFrame, notes: Mapping | None = None, keep: Column | None = None
    ) -> None:
        """Upsert the latest row for each key, unless the existing row is at least as recent."""
        super().upsert(latest_per_key(df, self.keys, self._newest_by), notes, keep)

    def _changes(self, incoming: DataFrame) -> DataFrame:
        sort_key = struct(*self._newest_by)
        existing_sort_key = col("_held")
        # Broadcast the incoming keys when there are few, so the existing rows are scanned without a shuffle.
        incoming_keys = materialize_lookup(incoming.select(*self.keys))
        existing = union_by_name([self.read(), incoming.limit(0)]).join(
            incoming_keys, self.keys, "left_semi"
        )
        existing = existing.select(
            *self.keys, sort_key.alias("_held"), col(PARTITION).alias("_leaves")
        )
        return (
            incoming.join(existing, self.keys, "left")
            .filter(existing_sort_key.isNull() | (sort_key > existing_sort_key))
            .drop("_held")
        )
