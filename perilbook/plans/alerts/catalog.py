"""Weather alert catalog: one row per alert, with its latest version or the incident it belongs to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, explode, struct

from perilbook.functions.places import distinct_zones
from perilbook.operators.components import with_component
from perilbook.operators.keyed import with_group_aggregates
from perilbook.plans.feeds.cleaning import get_latest_with_history
from perilbook.sources.scratch import materialize


def get_latest_alerts(sightings: DataFrame) -> DataFrame:
    """Return the latest version of each alert with its zones, sighting count and first/last seen times."""
    alerts = get_latest_with_history(sightings.drop("area_desc", "updates"))
    return alerts.withColumn("zones", array_join(distinct_zones(col("zones")), ","))


def resolve_update_chains(alerts: DataFrame) -> DataFrame:
    """Group alerts into incidents: connected components of the update graph, keyed by their earliest alert.

    A referenced alert that is missing from the input still connects the alerts that update it.
    """
    nodes = materialize(alerts.select("id", "effective", "updates"))
    edges = nodes.select(col("id").alias("a"), explode("updates").alias("b"))
    incident_alerts = with_group_aggregates(
        with_component(nodes.drop("updates"), "id", edges),
        "component",
        F.min(struct("effective", "id"))["id"].alias("incident_id"),
        F.min("effective").alias("incident_start"),
        count("*").alias("incident_alerts"),
    )
    return incident_alerts.drop("component", "effective")
