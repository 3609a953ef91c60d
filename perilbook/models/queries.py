"""Named queries that fit a model and apply it."""

from pyspark.sql import DataFrame, SparkSession

from perilbook.models import aftershocks, damage, narratives, regions, storm_counts
from perilbook.plans.feeds.cleaning import EARTHQUAKES
from perilbook.plans.views import Views


def storm_damage_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of property damage for storms after 2022, training on earlier storms."""
    return damage.predict_damage_risk(Views(spark, data_dir).storms())


def storm_damage_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute losses for storms with unreported damage, and score holdout storms for evaluation."""
    return damage.estimate_damage(Views(spark, data_dir).storms())


def storm_type_from_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the event type for lines that lack one, and score events after 2022 for evaluation."""
    views = Views(spark, data_dir)
    return narratives.predict_event_types(views.storm_events(), views.storm_lines())


def storm_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual storm counts per state and month for 2023 and 2024."""
    views = Views(spark, data_dir)
    return storm_counts.forecast_counts(views.storms(), views.states())


def quake_source_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster quakes, including those offshore and abroad, into 20 seismic regions."""
    return regions.cluster_source_regions(Views(spark, data_dir).newest(EARTHQUAKES))


def quake_aftershock_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast aftershocks within 25 km and one day of each quake of magnitude 4 or more."""
    views = Views(spark, data_dir)
    observed_slots = aftershocks.get_observed_slots(views.polls(EARTHQUAKES))
    return aftershocks.forecast_aftershocks(views.newest(EARTHQUAKES), observed_slots)
