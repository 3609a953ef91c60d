"""Views of every pipeline layer over a folder of input tables, for analyses that persist nothing."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from perilbook.config import load_rules
from perilbook.functions.times import utc_date
from perilbook.operators.keyed import union_by_name
from perilbook.operators.rules import filter_flagged_rows
from perilbook.plans.activity.rollup import CleanedSources, daily_activity
from perilbook.plans.costs.billing import BillingTables
from perilbook.plans.feeds.cleaning import (
    BRIEF_ALERTS,
    EARTHQUAKES,
    FEEDS,
    Feed,
    get_latest_sightings,
)
from perilbook.plans.states import build_state_dimension
from perilbook.plans.storms.cleaning import clean_storms, get_current_events
from perilbook.sources.extracts import empty_text_as_null
from perilbook.sources.inputs import read_polls, read_table

# The as-of time for the named queries, fixed to keep their results reproducible.
REPORT_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def union_feeds(build_df: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union the results of ``build_df`` for all feeds, adding a leading ``source`` column."""
    return union_by_name(
        build_df(feed).select(lit(feed.source).alias("source"), "*") for feed in FEEDS
    )


@dataclass(frozen=True)
class Views:
    """The input tables in ``data_dir`` and the views derived from them.

    ``arrived_from`` (inclusive) and ``arrived_before`` (exclusive) filter polls by fetch time and
    extracts by publication date.
    """

    spark: SparkSession
    data_dir: str
    as_of: datetime = REPORT_TIME
    arrived_from: datetime | None = None
    arrived_before: datetime | None = None

    def split_at(self, cutoff: datetime) -> tuple["Views", "Views"]:
        """Return views of the data that arrived before ``cutoff`` and of the data from then on."""
        return replace(self, arrived_before=cutoff), replace(self, arrived_from=cutoff)

    def table(self, name: str) -> DataFrame:
        """Read an input table without filtering or cleaning it."""
        return read_table(self.spark, self.data_dir, name)

    def states(self) -> DataFrame:
        """Return the state dimension."""
        return build_state_dimension(self.table("state_codes"))

    def polls(self, feed: Feed) -> DataFrame:
        """Return the feed's polls within the arrival range."""
        polls = read_polls(self.spark, self.data_dir, feed.polls_table)
        return self._arrived(polls, "fetched_at", lit)

    def documents(self, feed: Feed) -> DataFrame:
        """Return the parsed features of each poll."""
        return feed.documents(self.polls(feed))

    def sightings(self, feed: Feed) -> DataFrame:
        """Return every valid occurrence of a quake or alert in the feed's polls."""
        return feed.sightings(self.documents(feed))

    def newest(self, feed: Feed) -> DataFrame:
        """Return the latest sighting of each quake or alert."""
        return get_latest_sightings(self.sightings(feed))

    def storm_lines(self) -> DataFrame:
        """Return the extract lines within the arrival range, with empty strings replaced by null."""
        lines = empty_text_as_null(self.table("storm_rows"))
        return self._arrived(
            lines, "file_created", lambda timestamp: utc_date(lit(timestamp))
        )

    def storm_events(self) -> DataFrame:
        """Return the latest valid line for each event."""
        return get_current_events(self.storm_lines(), load_rules())

    def storm_quarantine(self) -> DataFrame:
        """Return the lines that fail a quality check, with the failure reasons."""
        return filter_flagged_rows(self.storm_lines(), load_rules())

    def storms(self, *extra_columns: str) -> DataFrame:
        """Return the cleaned storm events, retaining ``extra_columns`` from the source lines."""
        return clean_storms(self.storm_events(), self.as_of, keep=extra_columns)

    def cleaned(self) -> CleanedSources:
        """Return the cleaned rows of all three sources, with the columns needed to count them."""
        sightings = {
            feed.source: self.sightings(feed) for feed in (EARTHQUAKES, BRIEF_ALERTS)
        }
        return sightings | {"storms": self.storms()}

    def rollup(self) -> DataFrame:
        """Aggregate hazard activity by state and day."""
        return daily_activity(self.cleaned(), self.states())

    def billing(self) -> BillingTables:
        """Return the input tables for the cost reports."""
        return BillingTables(
            *map(
                self.table, ("compute_usage", "job_names", "flow_names", "list_prices")
            )
        )

    def _arrived(
        self, df: DataFrame, column: str, to_bound: Callable[[datetime], Column]
    ) -> DataFrame:
        if self.arrived_from:
            df = df.filter(col(column) >= to_bound(self.arrived_from))
        if self.arrived_before:
            df = df.filter(col(column) < to_bound(self.arrived_before))
        return df
