"""Named queries on hazard activity by state."""

from pyspark.sql import DataFrame, SparkSession

from perilbook.plans.activity import reports, unlocated, zones
from perilbook.plans.activity.rollup import deduplicate_sources, daily_activity
from perilbook.plans.feeds.cleaning import ALERTS, EARTHQUAKES
from perilbook.plans.views import Views


def earthquakes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate earthquake observations and magnitudes per state and day, reading no other source."""
    views = Views(spark, data_dir)
    return daily_activity(
        {EARTHQUAKES.source: views.sightings(EARTHQUAKES)}, views.states()
    )


def alerts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and severe alert observations per state and day, reading no other source."""
    views = Views(spark, data_dir)
    return daily_activity({ALERTS.source: views.sightings(ALERTS)}, views.states())


def storms_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate storm events and their impact per state and day, reading no other source."""
    views = Views(spark, data_dir)
    return daily_activity({"storms": views.storms()}, views.states())


def top_storm_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten states with the most storm events."""
    return reports.get_top_states(Views(spark, data_dir).rollup(), "storm_event_count")


def top_earthquake_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten states with the most earthquake observations."""
    return reports.get_top_states(Views(spark, data_dir).rollup(), "earthquake_count")


def hazard_activity_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rollup with each earthquake and alert counted once instead of once per poll."""
    views = Views(spark, data_dir)
    return daily_activity(deduplicate_sources(views.cleaned()), views.states())


def state_rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series for every state, with 7- and 30-day totals and spike flags."""
    views = Views(spark, data_dir)
    return reports.compute_rolling_activity(views.rollup(), views.states())


def state_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's streaks of consecutive days with hazard activity."""
    return reports.find_activity_streaks(Views(spark, data_dir).rollup())


def state_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly ranking of states for each hazard."""
    return reports.rank_states_by_month(Views(spark, data_dir).rollup())


def zone_hazard_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hazard exposure per county and forecast zone: earthquakes, hours under alert, storms."""
    views = Views(spark, data_dir)
    hazards = (views.newest(EARTHQUAKES), views.newest(ALERTS), views.storms("cz_type"))
    return zones.build_zone_profile(
        *hazards, views.table("zone_points"), views.states()
    )


def unlocated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched location strings that exclude records from the rollup, with candidate states."""
    views = Views(spark, data_dir)
    return unlocated.summarize_unlocated_records(views.cleaned(), views.states())
