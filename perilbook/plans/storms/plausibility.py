"""Plausibility checks on cleaned storm events that row-level rules cannot express.

Both functions take cleaned storms that include ``cz_type``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from perilbook.functions.sphere import great_circle_km, is_valid_lat_lon
from perilbook.operators.proximity import point
from perilbook.operators.sessions import with_session_start
from perilbook.plans.states import map_storms_to_zones
from perilbook.sources.scratch import materialize


def find_duplicate_reports(
    storms: DataFrame, gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find possible duplicates by sessionizing events of the same type and zone on begin time.

    For true duplicates, the rollup overcounts deaths and damage by the total minus the largest report.
    """
    keys = ["state_name", "cz_type", "cz_fips", "event_type"]
    metrics = ["deaths_direct", "damage_total_usd"]
    events = materialize(
        storms.select(*keys, "event_id", "begin_time", *metrics).dropna(subset=keys)
    )
    return (
        with_session_start(events, keys, "begin_time", gap)
        .groupBy(*keys, col("session_start").alias("first_begin"))
        .agg(
            F.max("begin_time").alias("last_begin"),
            F.min("event_id").alias("first_event_id"),
            count("*").alias("reports"),
            *(
                zeroifnull(F.sum(metric) - F.max(metric)).alias(f"excess_{metric}")
                for metric in metrics
            ),
        )
        .filter("reports > 1")
    )


def find_misplaced_events(
    storms: DataFrame,
    zones: DataFrame,
    states: DataFrame,
    max_distance_km: float = 100.0,
) -> DataFrame:
    """Find events whose ``begin_lat`` and ``begin_lon`` are invalid or far from their zone's centre."""
    latitude = col("begin_lat")
    longitude = col("begin_lon")
    with_zone = (
        map_storms_to_zones(storms, states, "begin_lat", "begin_lon")
        .dropna("all", subset=["begin_lat", "begin_lon"])
        .join(zones.select("ugc", "latitude", "longitude"), "ugc", "left")
    )
    has_valid_coords = is_valid_lat_lon(latitude, longitude).eqNullSafe(True)
    zone_centre = point(col("latitude"), col("longitude"))
    distance = when(
        has_valid_coords, great_circle_km(point(latitude, longitude), zone_centre)
    )
    finding = when(~has_valid_coords, "impossible").when(
        distance > max_distance_km, "far_from_zone"
    )
    checked = with_zone.select(
        "event_id",
        "ugc",
        latitude,
        longitude,
        distance.alias("distance_km"),
        finding.alias("finding"),
    )
    return checked.filter("finding IS NOT NULL")
