"""Alert coverage by area and time. All functions expect one row per alert."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    get,
    least,
    left,
    lit,
    posexplode_outer,
    sequence,
)

from perilbook.functions.columns import sum_columns
from perilbook.functions.impact import is_severe
from perilbook.functions.places import zones_to_areas, distinct_zones
from perilbook.functions.times import DAY, last_overlapping_slot, time_slot_index
from perilbook.operators.intervals import merge_intervals, peak_overlap
from perilbook.plans.states import filter_known_states

CHUNK_DAYS = 32


def get_active_periods(alerts: DataFrame) -> DataFrame:
    """Return alerts with a positive duration as intervals from ``start`` to ``end``."""
    alerts_with_duration = alerts.filter(col("expires") > col("effective"))
    return alerts_with_duration.withColumnsRenamed(
        {"effective": "start", "expires": "end"}
    )


def explode_zone_periods(alerts: DataFrame) -> DataFrame:
    """Explode the output of ``get_active_periods`` to one row per alert and zone (``ugc``)."""
    return get_active_periods(alerts).withColumn(
        "ugc", explode(distinct_zones(col("zones")))
    )


def count_in_force_by_state_and_day(alerts: DataFrame, states: DataFrame) -> DataFrame:
    """Count active, severe and new alerts, and the zones they cover, per state and UTC date."""
    zones = col("zones")
    area = left("ugc", lit(2))
    per_zone = (
        _split_into_date_chunks(alerts)
        .withColumn("zones", distinct_zones(zones))
        .select("*", posexplode_outer(zones).alias("index", "ugc"))
    )
    # Zones are sorted, so flagging the first zone in each state counts an alert once per state.
    is_first_in_state = ~area.eqNullSafe(left(get(zones, col("index") - 1), lit(2)))
    is_new = col("day") == time_slot_index(col("effective"), DAY)
    zone_days = (
        filter_known_states(
            per_zone.withColumn("counts", is_first_in_state), states, area
        )
        .withColumn("day", explode(sequence("first_day", "last_day")))
        .groupBy("state_abbr", "day", "ugc")
        .agg(
            count_if("counts").alias("alerts"),
            count_if(col("counts") & is_severe(col("severity"))).alias("severe_alerts"),
            count_if(col("counts") & is_new).alias("new_alerts"),
        )
    )
    activity_date = date_from_unix_date(col("day").cast("int")).alias("activity_date")
    return zone_days.groupBy("state_abbr", activity_date).agg(
        *sum_columns("alerts", "severe_alerts", "new_alerts"), count("*").alias("zones")
    )


def _split_into_date_chunks(alerts: DataFrame) -> DataFrame:
    """Chunk each alert's date range and rebalance to avoid skew, as an expiry may be centuries away."""
    effective = col("effective")
    first_day = time_slot_index(effective, DAY)
    last_day = last_overlapping_slot(effective, col("expires"), DAY)
    chunks = alerts.withColumn(
        "first_day", explode(sequence(first_day, last_day, lit(CHUNK_DAYS)))
    )
    chunks = chunks.withColumn(
        "last_day", least(last_day, col("first_day") + CHUNK_DAYS - 1)
    )
    return chunks.hint("rebalance", "id", "first_day")


def merge_zone_periods(alerts: DataFrame) -> DataFrame:
    """Merge each zone's alert intervals into periods of continuous coverage."""
    weights = {
        "alerts": lit(1),
        "severe_alerts": is_severe(col("severity")).cast("int"),
    }
    merged_periods = merge_intervals(
        explode_zone_periods(alerts).withColumns(weights), ["ugc"], list(weights)
    )
    return merged_periods.withColumnsRenamed(
        {"start": "spell_start", "end": "spell_end"}
    )


def compute_peak_concurrency(alerts: DataFrame, states: DataFrame) -> DataFrame:
    """Compute each state's peak number of concurrent alerts and when it was first reached."""
    per_state = filter_known_states(
        get_active_periods(alerts), states, explode(zones_to_areas(col("zones")))
    )
    peaks = peak_overlap(per_state, ["state_abbr"])
    return peaks.withColumnsRenamed({"intervals": "alerts", "peak": "peak_alerts"})
