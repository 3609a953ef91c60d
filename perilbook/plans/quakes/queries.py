"""Named queries on earthquakes."""

from pyspark.sql import DataFrame, SparkSession

from perilbook.plans.feeds.cleaning import EARTHQUAKES
from perilbook.plans.quakes import catalog, sequences
from perilbook.plans.views import Views


def latest_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with the latest version of each earthquake."""
    views = Views(spark, data_dir)
    return catalog.latest_quakes(views.sightings(EARTHQUAKES), views.states())


def quake_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each earthquake's first report and every later revision."""
    return catalog.build_revision_log(Views(spark, data_dir).sightings(EARTHQUAKES))


def quake_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quake reporting delays, which determine how long daily figures stay provisional."""
    views = Views(spark, data_dir)
    return catalog.compute_reporting_delay(views.sightings(EARTHQUAKES), views.states())


def quake_nearest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the state from the nearest zone within 100 km for quakes whose place does not name one."""
    views = Views(spark, data_dir)
    return catalog.find_nearest_state(
        views.newest(EARTHQUAKES), views.table("zone_points"), views.states()
    )


def quake_magnitude_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the magnitude-frequency curve and its b-value for each state."""
    views = Views(spark, data_dir)
    return catalog.compute_magnitude_frequency(
        views.newest(EARTHQUAKES), views.states()
    )


def quake_aftershock_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag quakes that follow a stronger one within 24 hours and 10 km, and identify their mainshock."""
    return sequences.flag_aftershocks(Views(spark, data_dir).newest(EARTHQUAKES))


def quake_sequence_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster quakes into sequences by linking those at most 6 hours and 10 km apart."""
    return sequences.cluster_sequences(Views(spark, data_dir).newest(EARTHQUAKES))
