"""Named queries on weather alerts."""

from pyspark.sql import DataFrame, SparkSession

from perilbook.plans.alerts import catalog, coverage, skill
from perilbook.plans.feeds.cleaning import ALERTS
from perilbook.plans.states import map_storms_to_zones
from perilbook.plans.views import Views


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each alert with all its zones."""
    return catalog.get_latest_alerts(Views(spark, data_dir).sightings(ALERTS))


def alert_update_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each alert to its incident, so that an alert and its updates can be counted once."""
    return catalog.resolve_update_chains(Views(spark, data_dir).newest(ALERTS))


def alerts_in_force_by_state_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts in every state they cover and on every day they are active."""
    views = Views(spark, data_dir)
    return coverage.count_in_force_by_state_and_day(
        views.newest(ALERTS), views.states()
    )


def alert_zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's periods of continuous alert coverage."""
    return coverage.merge_zone_periods(Views(spark, data_dir).newest(ALERTS))


def alert_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's peak number of concurrent alerts and when it was first reached."""
    views = Views(spark, data_dir)
    return coverage.compute_peak_concurrency(views.newest(ALERTS), views.states())


def storm_alert_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each storm began in a zone with an active alert, and the alert's lead time."""
    views = Views(spark, data_dir)
    storms = map_storms_to_zones(views.storms("cz_type"), views.states())
    return skill.compute_lead_times(storms, views.newest(ALERTS))


def alert_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each forecast office's alerts were verified by a reported storm."""
    views = Views(spark, data_dir)
    storms = map_storms_to_zones(views.storms("cz_type"), views.states())
    return skill.compute_verification_metrics(storms, views.newest(ALERTS))
