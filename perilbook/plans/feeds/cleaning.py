"""Parse feed polls into validated sightings.

Every poll is a snapshot of the current records, so a quake or alert appears many times. Each appearance
is a *sighting*, identified by its poll and position in the payload. Cleaning does not deduplicate them.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    max_by,
    posexplode_outer,
    struct,
)

from perilbook.functions.columns import with_pushdown_barrier
from perilbook.functions.documents import EMPTY_STRUCT_TYPE, with_json_array_field
from perilbook.functions.places import state_of_zone
from perilbook.functions.times import from_epoch_millis, from_iso_text
from perilbook.operators.expectations import (
    Expectations,
    filter_invalid_rows,
    filter_valid_rows,
)
from perilbook.operators.keyed import latest_per_key

# Sort keys that order sightings from oldest to newest.
SIGHTING_ORDER = ("fetched_at", "poll_id", "pos")


@dataclass(frozen=True, eq=False)
class Feed:
    """A polled GeoJSON feed: its feature schema, output columns and data quality expectations."""

    source: str
    polls_table: str
    feature_type: str
    columns: Callable[[], list[Column]]
    expectations: Expectations

    def documents(self, polls: DataFrame, *extra_columns: str) -> DataFrame:
        """Parse each poll and select its id, fetch time, ``features`` and any ``extra_columns``."""
        return with_features(polls, self.feature_type).select(
            "poll_id", "fetched_at", "features", *extra_columns
        )

    def features(self, documents: DataFrame) -> DataFrame:
        """Flatten ``features`` to one row per element, keeping the other document columns."""
        exploded = explode_features(documents)
        return exploded.select("*", *self.columns()).drop("feature")

    def sightings(self, documents: DataFrame) -> DataFrame:
        """Return the features that pass all expectations."""
        return filter_valid_rows(self.features(documents), self.expectations)

    def rejects(self, documents: DataFrame) -> DataFrame:
        """Return the invalid features, with their failed expectations in ``failed_rules``."""
        return filter_invalid_rows(self.features(documents), self.expectations)


def with_features(polls: DataFrame, feature_type: str = EMPTY_STRUCT_TYPE) -> DataFrame:
    """Parse the payload, adding the ``is_whole`` flag and ``features`` (null for failed polls)."""
    return with_json_array_field(polls, "payload", "features", feature_type)


def explode_features(documents: DataFrame) -> DataFrame:
    """Explode ``features`` to one row per element, as ``pos`` and ``feature``."""
    other_columns = [
        name for name in documents.columns if name not in ("poll_id", "features")
    ]
    # For a non-outer explode, Spark adds a size filter that would parse every payload two more times.
    exploded = documents.select(
        "poll_id", posexplode_outer("features").alias("pos", "feature"), *other_columns
    )
    return exploded.filter(col("pos").isNotNull())


def get_latest_sightings(sightings: DataFrame) -> DataFrame:
    """Return the latest sighting of each id."""
    return latest_per_key(sightings, ["id"], SIGHTING_ORDER)


def get_latest_with_history(sightings: DataFrame) -> DataFrame:
    """Return the latest sighting of each id with its ``sightings`` count, ``first_seen`` and ``last_seen``."""
    value_columns = [
        name for name in sightings.columns if name not in ("id", *SIGHTING_ORDER)
    ]
    per_id = sightings.groupBy("id").agg(
        max_by(struct(*value_columns), struct(*SIGHTING_ORDER)).alias("newest"),
        count("*").alias("sightings"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    return per_id.select("id", "newest.*", "sightings", "first_seen", "last_seen")


def _property_columns(*fields: str) -> list[Column]:
    return [expr(f"feature.properties.{field}") for field in fields]


def _quake_columns() -> list[Column]:
    coordinate_fields = enumerate(("longitude", "latitude", "depth_km"))
    return [
        expr("feature.id"),
        *_property_columns(
            "mag",
            "place",
            "type AS event_type",
            "status",
            "tsunami != 0 AS tsunami_flag",
        ),
        from_epoch_millis(col("feature.properties.time")).alias("event_time"),
        *(
            expr(f"get(feature.geometry.coordinates, {i}) AS {name}")
            for i, name in coordinate_fields
        ),
    ]


def _alert_columns() -> list[Column]:
    zones, effective, expires = _property_columns("geocode.UGC", "effective", "expires")
    return [
        *_property_columns(
            "id", "event", "severity", "certainty", "urgency", "headline"
        ),
        *_property_columns("areaDesc AS area_desc"),
        state_of_zone(get(zones, 0)).alias("state_abbr"),
        with_pushdown_barrier(effective=from_iso_text(effective)),
        from_iso_text(expires).alias("expires"),
        *_property_columns(
            "senderName AS sender_name", "references.identifier AS updates"
        ),
        zones.alias("zones"),
    ]


EARTHQUAKES = Feed(
    source="earthquakes",
    polls_table="quake_polls",
    feature_type="""struct<
        id: string,
        geometry: struct<coordinates: array<double>>,
        properties: struct<
            mag: double, place: string, type: string, status: string, tsunami: bigint, time: bigint
        >
    >""",
    columns=_quake_columns,
    expectations={
        "valid_event_id": "id IS NOT NULL",
        "valid_magnitude": "mag BETWEEN -2 AND 10",
        "valid_event_time": "event_time IS NOT NULL",
        "valid_coordinates": "longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90",
    },
)

ALERTS = Feed(
    source="alerts",
    polls_table="alert_polls",
    feature_type="""struct<
        properties: struct<
            id: string, event: string, severity: string, certainty: string, urgency: string,
            headline: string, areaDesc: string, senderName: string,
            effective: string, expires: string,
            geocode: struct<UGC: array<string>>,
            references: array<struct<identifier: string>>
        >
    >""",
    columns=_alert_columns,
    expectations={
        "valid_alert_id": "id IS NOT NULL",
        "valid_event": "event IS NOT NULL",
        "valid_severity": "severity IS NOT NULL",
        "valid_effective": "effective IS NOT NULL",
    },
)

FEEDS = (EARTHQUAKES, ALERTS)


def _brief_alert_columns() -> list[Column]:
    zones, effective = _property_columns("geocode.UGC", "effective")
    return [
        *_property_columns("id", "event", "severity"),
        state_of_zone(get(zones, 0)).alias("state_abbr"),
        with_pushdown_barrier(effective=from_iso_text(effective)),
    ]


# Same sightings as ``ALERTS``, pruned to the fields needed for counting so that the parser skips the rest.
BRIEF_ALERTS = replace(
    ALERTS,
    feature_type="""struct<
        properties: struct<
            id: string, event: string, severity: string, effective: string,
            geocode: struct<UGC: array<string>>
        >
    >""",
    columns=_brief_alert_columns,
)
