"""The earthquake catalog: each quake's latest version, revision history, state and magnitude."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
)

from perilbook.functions.places import state_of_place
from perilbook.functions.sphere import great_circle_km
from perilbook.functions.times import (
    DAY,
    HOUR,
    first_of_month,
    utc_date,
    whole_seconds_between,
)
from perilbook.operators.ordered import split_into_blocks, with_lag_and_lead
from perilbook.operators.proximity import point, join_within_radius
from perilbook.plans.feeds.cleaning import SIGHTING_ORDER, get_latest_with_history
from perilbook.plans.states import filter_known_states, with_state_by_code
from perilbook.sources.scratch import materialize

# A change in any of these columns creates a new version of a quake.
VERSIONED_COLUMNS = (
    "mag",
    "place",
    "status",
    "event_time",
    "longitude",
    "latitude",
    "depth_km",
)

# Magnitudes are reported in bins of 0.01, so a threshold effectively starts half a bin lower.
HALF_MAGNITUDE_BIN = 0.005


def latest_quakes(sightings: DataFrame, states: DataFrame) -> DataFrame:
    """Return the latest version of each quake, with its state, sighting count and first/last seen times."""
    history_columns = ["sightings", "first_seen", "last_seen"]
    quakes = get_latest_with_history(sightings)
    value_columns = [name for name in quakes.columns if name not in history_columns]
    with_state = with_state_by_code(quakes, states, state_of_place(col("place")))
    return with_state.select(*value_columns, "state_abbr", *history_columns)


def build_revision_log(sightings: DataFrame) -> DataFrame:
    """Return one row per quake version, collapsing consecutive sightings with identical values."""
    values = col("values")
    df = sightings.select(
        "id", *SIGHTING_ORDER, struct(*VERSIONED_COLUMNS).alias("values")
    )
    blocks = split_into_blocks(materialize(df), ["id", *SIGHTING_ORDER])
    version_starts = (
        with_lag_and_lead(blocks, ["id"], SIGHTING_ORDER, values)
        .filter(~values.eqNullSafe(col("previous")))
        .select(
            *blocks.columns,
            col("position").alias("first_row"),
            col("group_rows").alias("last_row")
        )
    )
    version_info = struct("fetched_at", "first_row", values["mag"].alias("mag"))
    next_start_row = coalesce("next.first_row", col("last_row") + 1)
    return with_lag_and_lead(
        materialize(version_starts), ["id"], SIGHTING_ORDER, version_info
    ).select(
        "id",
        col("position").cast("int").alias("version"),
        col("fetched_at").alias("seen_at"),
        col("next.fetched_at").alias("superseded_at"),
        "values.mag",
        col("previous.mag").alias("previous_mag"),
        "values.status",
        "values.event_time",
        (next_start_row - col("first_row")).alias("sightings"),
    )


def compute_reporting_delay(sightings: DataFrame, states: DataFrame) -> DataFrame:
    """Summarize how long quakes took to appear on the feed, per state (including null) and month.

    ``on_a_later_date`` counts late-arriving quakes, which update the rollup for a day that has already ended.
    """
    event_time = col("event_time")
    first_seen = col("first_seen")
    delay = whole_seconds_between(event_time, first_seen)
    return (
        latest_quakes(sightings, states)
        .groupBy("state_abbr", first_of_month(utc_date(event_time)).alias("month"))
        .agg(
            count("*").alias("quakes"),
            count_if(delay <= HOUR.total_seconds()).alias("within_an_hour"),
            count_if(delay > DAY.total_seconds()).alias("over_a_day"),
            count_if(utc_date(first_seen) > utc_date(event_time)).alias(
                "on_a_later_date"
            ),
            avg(delay).alias("mean_delay_seconds"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def find_nearest_zone(
    quakes: DataFrame, zones: DataFrame, states: DataFrame, radius_km: float = 100.0
) -> DataFrame:
    """Return each quake's id and magnitude, with the nearest state zone within the radius, if any."""
    location = point(col("latitude"), col("longitude"))
    epicentres = materialize(quakes.select("id", "mag", location.alias("point")))
    candidates = (
        filter_known_states(zones, states, col("state_abbr"))
        .dropna(subset=["latitude", "longitude"])
        .select(
            "ugc",
            col("state_abbr").alias("nearest_state_abbr"),
            location.alias("other"),
        )
    )
    distance = great_circle_km(col("point"), col("other")).alias("distance_km")
    nearest_zones = (
        join_within_radius(epicentres, candidates, radius_km)
        .groupBy("id")
        .agg(F.min(struct(distance, "ugc", "nearest_state_abbr")).alias("zone"))
    )
    joined = epicentres.join(nearest_zones, "id", "left")
    return joined.select(
        "id", "mag", "zone.ugc", "zone.nearest_state_abbr", "zone.distance_km"
    )


def find_nearest_state(
    quakes: DataFrame, zones: DataFrame, states: DataFrame
) -> DataFrame:
    """Apply ``find_nearest_zone`` to the quakes whose ``place`` does not name a state."""
    with_state = with_state_by_code(quakes, states, state_of_place(col("place")))
    return find_nearest_zone(
        with_state.filter("state_abbr IS NULL"), zones, states
    ).drop("mag")


def compute_magnitude_frequency(
    quakes: DataFrame, states: DataFrame, min_quakes: int = 10
) -> DataFrame:
    """Compute cumulative earthquake counts and b-values per state and magnitude threshold (1, 1.5, ...).

    The b-value is Aki's maximum-likelihood slope of the Gutenberg-Richter law.
    """
    mag = col("mag")
    earthquakes = quakes.filter((col("event_type") == "earthquake") & (mag >= 1))
    magnitude_bins = (
        filter_known_states(earthquakes, states, state_of_place(col("place")))
        .groupBy("state_abbr", floor(mag * 2).alias("halves"))
        .agg(count("*").alias("quakes"), F.sum(mag).alias("mag_sum"))
    )
    frequency_curve = (
        magnitude_bins.withColumn("reached", explode(sequence(lit(2), "halves")))
        .groupBy("state_abbr", (col("reached") / 2).alias("threshold"))
        .agg(
            F.sum("quakes").alias("quakes"),
            (F.sum("mag_sum") / F.sum("quakes")).alias("mean_mag"),
        )
    )
    b_value = math.log10(math.e) / (
        col("mean_mag") - col("threshold") + HALF_MAGNITUDE_BIN
    )
    return frequency_curve.withColumn(
        "b_value", when(col("quakes") >= min_quakes, b_value)
    )
