"""Storage locations and table definitions for one environment.

``bronze`` holds raw ingested data, ``quarantine`` records that failed validation, ``silver`` cleaned
records, ``gold`` reporting tables, ``live`` tables maintained by streaming jobs, and ``audit`` the log
of released lines and purged events. ``archive`` holds compacted snapshots.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date, year, zeroifnull

from perilbook.functions.times import utc_date
from perilbook.operators.rules import filter_flagged_rows
from perilbook.plans.activity.rollup import KEYS, CleanedSources
from perilbook.plans.feeds.cleaning import FEEDS, Feed
from perilbook.plans.feeds.raw import declared_schema, extract_raw_documents
from perilbook.plans.storms.cleaning import STORED_ORDER
from perilbook.sources.folders import Folder
from perilbook.sources.inputs import SCHEMAS
from perilbook.sources.landing import SNAPSHOT_KEYS
from perilbook.sources.scratch import new_scratch_folder
from perilbook.sources.tables import (
    AppendTable,
    KeyedTable,
    LatestTable,
    VersionedTable,
    create_empty_df,
)


@dataclass(frozen=True)
class Warehouse:
    """An environment stored under ``root``. The landing and staging folders may be located elsewhere."""

    spark: SparkSession
    root: str
    landing_root: str | None = None
    staging_root: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty environment in the session's shared folder."""
        return cls(spark, new_scratch_folder(spark))

    def folder(self, name: str) -> Folder:
        """Return a folder relative to the root, such as ``gold/states``."""
        return Folder(self.spark, f"{self.root}/{name}")

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/checkpoints/{name}"

    def landing(self) -> Folder:
        """Return the landing folder for feed snapshots."""
        return Folder(self.spark, self.landing_root or f"{self.root}/landing")

    def staging(self) -> Folder:
        """Return the staging folder for storm extracts."""
        return Folder(self.spark, self.staging_root or f"{self.root}/staging")

    def archive(self, feed: Feed) -> KeyedTable:
        """Return the snapshot archive for completed days, partitioned by days since the Unix epoch."""
        epoch_day = unix_date(utc_date(col("_fetched_at")))
        return KeyedTable(
            self.folder(f"archive/{feed.source}"), SNAPSHOT_KEYS, epoch_day
        )

    def raw(self, feed: Feed) -> AppendTable:
        """Return the feed's bronze table: one row per snapshot, with a column for every field seen so far."""
        folder = self.folder(f"bronze/{feed.source}")
        return AppendTable(
            folder, lambda: create_empty_df(self.spark, declared_schema(feed))
        )

    def sightings(self, feed: Feed) -> AppendTable:
        """Return the silver table of features that passed the feed's validation rules."""
        return self._features("silver", feed, feed.sightings)

    def rejects(self, feed: Feed) -> AppendTable:
        """Return the quarantine table of features that failed the feed's validation rules."""
        return self._features("quarantine", feed, feed.rejects)

    def storm_lines(self) -> AppendTable:
        """Return the table of typed lines from all ingested storm extracts."""
        folder = self.folder("bronze/storm_lines")
        return AppendTable(
            folder, lambda: create_empty_df(self.spark, SCHEMAS["storm_rows"])
        )

    def storm_events(self, layer: str = "bronze") -> LatestTable:
        """Return the table of each storm event's latest valid line. A republished year rewrites its partition."""
        folder = self.folder(f"{layer}/storm_events")
        return LatestTable(folder, ["event_id"], zeroifnull("file_year"), STORED_ORDER)

    def storm_quarantine(self, name: str = "storm_lines") -> AppendTable:
        """Return the quarantine table of flagged lines from all loads."""
        folder = self.folder(f"quarantine/{name}")
        return AppendTable(
            folder, lambda: filter_flagged_rows(self.storm_lines().template(), [])
        )

    def storm_releases(self) -> AppendTable:
        """Return the audit table of lines released from quarantine after a rule change."""
        schema = "line_id bigint, event_id bigint, _released_at timestamp"
        return AppendTable(
            self.folder("audit/storm_releases"),
            lambda: create_empty_df(self.spark, schema),
        )

    def storms(self) -> VersionedTable:
        """Return the cleaned storm events table. Its input from the event table is already grouped by year."""
        return VersionedTable(
            self.folder("silver/storms"), partition_by="event_year", compact=False
        )

    def states(self, layer: str = "gold") -> VersionedTable:
        """Return the state dimension table. ``silver`` and ``gold`` each have a copy."""
        return VersionedTable(self.folder(f"{layer}/states"))

    def rollup(self) -> KeyedTable:
        """Return the rollup table of hazard activity by state and day."""
        return KeyedTable(
            self.folder("gold/daily_activity"), KEYS, year("activity_date")
        )

    def id_sketches(self) -> VersionedTable:
        """Return the table of quake and alert ID sketches by state and day."""
        return VersionedTable(self.folder("gold/daily_id_sketches"))

    def cleaned(self) -> CleanedSources:
        """Read the cleaned records of all three sources."""
        sightings = {feed.source: self.sightings(feed).read() for feed in FEEDS}
        return sightings | {"storms": self.storms().read()}

    def tables(self) -> dict[str, AppendTable | VersionedTable]:
        """Return the scheduled jobs' tables, keyed by layer and name, such as ``gold.daily_activity``."""
        tables = [
            get_table(feed)
            for get_table in (self.raw, self.sightings, self.rejects)
            for feed in FEEDS
        ]
        tables += [
            self.storm_lines(),
            self.storm_events(),
            self.storm_quarantine(),
            self.storms(),
        ]
        tables += [self.storm_releases(), self.storm_events("audit")]
        tables += [
            self.states("silver"),
            self.states("gold"),
            self.rollup(),
            self.id_sketches(),
        ]
        return {".".join(table.folder.path.split("/")[-2:]): table for table in tables}

    def _features(
        self, layer: str, feed: Feed, transform: Callable[[DataFrame], DataFrame]
    ) -> AppendTable:
        folder = self.folder(f"{layer}/{feed.source}")
        return AppendTable(
            folder,
            lambda: transform(extract_raw_documents(feed, self.raw(feed).template())),
        )
