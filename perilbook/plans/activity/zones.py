"""All three hazards aggregated by county and forecast zone, a finer grain than the state-level rollup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros

from perilbook.functions.columns import sum_columns
from perilbook.functions.times import HOUR, to_micros
from perilbook.operators.keyed import union_by_name
from perilbook.plans.alerts.coverage import merge_zone_periods
from perilbook.plans.quakes.catalog import find_nearest_zone
from perilbook.plans.states import map_storms_to_zones


def build_zone_profile(
    quakes: DataFrame,
    alerts: DataFrame,
    storms: DataFrame,
    zones: DataFrame,
    states: DataFrame,
) -> DataFrame:
    """Aggregate quakes (by nearest zone), hours under alert and storm impact for each affected zone.

    Expects one row per quake and alert, and cleaned storms with ``cz_type``. Hours in which several
    alerts overlap are counted once. ``zone_name`` is null for codes missing from ``zones``.
    """
    alert_hours = (unix_micros("spell_end") - unix_micros("spell_start")) / to_micros(
        HOUR
    )
    hazards = [
        find_nearest_zone(quakes, zones, states)
        .dropna(subset="ugc")
        .select("ugc", "mag"),
        merge_zone_periods(alerts).select(
            "ugc", "alerts", alert_hours.alias("hours_under_alert")
        ),
        map_storms_to_zones(storms, states, "deaths_direct", "damage_total_usd"),
    ]
    return (
        union_by_name(hazards)
        .groupBy("ugc")
        .agg(
            count("mag").alias("quakes"),
            F.max("mag").alias("max_magnitude"),
            *sum_columns("alerts", "hours_under_alert"),
            count("event_id").alias("storm_events"),
            *sum_columns("deaths_direct", "damage_total_usd"),
        )
        .join(zones.select("ugc", "zone_name"), "ugc", "left")
    )
