"""Named queries that stream the input tables into a new warehouse and return the resulting live table."""

from pyspark.sql import DataFrame, SparkSession

from perilbook.config import load_rules
from perilbook.plans.feeds.cleaning import ALERTS, EARTHQUAKES, FEEDS, Feed
from perilbook.plans.views import Views
from perilbook.sources.extracts import stage_extracts
from perilbook.sources.inputs import read_polls, stream_table
from perilbook.streaming import alerts, daily, quakes, storms
from perilbook.warehouse import Warehouse


def _load_sightings(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    polls = read_polls(spark, data_dir, feed.polls_table, as_stream=True)
    return feed.sightings(feed.documents(polls))


def stream_quake_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each earthquake, upserting revisions as they arrive."""
    catalog = quakes.update_catalog(
        Warehouse.scratch(spark), _load_sightings(spark, data_dir, EARTHQUAKES)
    )
    location_cols = ("longitude", "latitude", "depth_km")
    return catalog.select(
        "id",
        "poll_id",
        "fetched_at",
        "mag",
        "place",
        "status",
        "event_time",
        *location_cols
    )


def stream_quake_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate earthquakes per state over one-hour windows that slide every 15 minutes."""
    sightings = _load_sightings(spark, data_dir, EARTHQUAKES)
    states = Views(spark, data_dir).states()
    return quakes.update_sliding_windows(Warehouse.scratch(spark), sightings, states)


def stream_quake_swarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions of three or more quakes in a state with no gap longer than 30 minutes."""
    sightings = _load_sightings(spark, data_dir, EARTHQUAKES)
    states = Views(spark, data_dir).states()
    return quakes.update_swarms(Warehouse.scratch(spark), sightings, states)


def stream_new_severe_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one notice per state for each new or changed severe alert, deduplicated across polls."""
    sightings = _load_sightings(spark, data_dir, ALERTS)
    states = Views(spark, data_dir).states()
    return alerts.emit_severe_notices(Warehouse.scratch(spark), sightings, states)


def stream_quakes_near_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quakes of magnitude 2 or more that occur up to three hours after a severe alert in the same state."""
    return alerts.emit_quakes_after_alerts(
        Warehouse.scratch(spark),
        _load_sightings(spark, data_dir, EARTHQUAKES),
        _load_sightings(spark, data_dir, ALERTS),
        Views(spark, data_dir).states(),
    )


def stream_state_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quake and alert measures per state and day without waiting for the daily rollup."""
    sightings = {feed.source: _load_sightings(spark, data_dir, feed) for feed in FEEDS}
    return daily.update_state_activity(
        Warehouse.scratch(spark), sightings, Views(spark, data_dir).states()
    )


def stream_cost_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account spend per day and product, handling late and duplicate usage records."""
    usage = stream_table(spark, data_dir, "compute_usage")
    prices = Views(spark, data_dir).table("list_prices")
    return daily.update_spend(Warehouse.scratch(spark), usage, prices)


def stream_storm_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute storm totals per state and year, ingesting extracts as they are staged."""
    views = Views(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    stage_extracts(views.storm_lines(), warehouse.staging())
    return storms.update_yearly_totals(
        warehouse, load_rules(), views.states(), views.as_of
    )
