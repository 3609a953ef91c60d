"""Repair jobs for stored storm events: replay quarantined lines and purge withdrawn events.

Both are idempotent and safe to rerun after an interruption at any point.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct, when

from perilbook.functions.columns import total
from perilbook.jobs.storm_load import merge_lines, update_cleaned
from perilbook.operators.keyed import (
    materialize_lookup,
    broadcast_if_small,
    left_join_salting_nulls,
    union_by_name,
)
from perilbook.operators.rules import FLAG_COLUMNS, Rule
from perilbook.plans.storms.cleaning import EDITION_KEYS, prepare_valid_lines
from perilbook.sources.scratch import materialize
from perilbook.sources.tables import PARTITION
from perilbook.warehouse import Warehouse


def replay_quarantine(warehouse: Warehouse, rules: Sequence[Rule]) -> None:
    """Upsert previously rejected lines that have no errors under ``rules``, and record their release.

    Does not read the extracts or modify the quarantine table. A line never replaces a newer one.
    """
    releases = warehouse.storm_releases()
    valid_lines = prepare_valid_lines(_read_rejected_lines(warehouse), rules)
    pending_lines = materialize(
        valid_lines.join(releases.read(), "line_id", "left_anti")
    )
    if not pending_lines.isEmpty():
        merge_lines(warehouse, pending_lines, rules)
        new_releases = pending_lines.select(
            "line_id", "event_id", current_timestamp().alias("_released_at")
        )
        releases.append(new_releases.distinct(), releases.last_load() + 1)


def get_replay_outcomes(warehouse: Warehouse, events_before: DataFrame) -> DataFrame:
    """Return each rejected line's replay outcome, with its event's line ID before and after the replay."""
    released = (
        warehouse.storm_releases().read().select("line_id", lit(True).alias("released"))
    )
    lines = _read_rejected_lines(warehouse).select("line_id", "event_id").distinct()
    lines = lines.join(released, "line_id", "left")
    for name, events in (
        ("line_before", events_before),
        ("line_after", warehouse.storm_events().read()),
    ):
        event_line_ids = events.select("event_id", col("line_id").alias(name))
        lines = left_join_salting_nulls(
            lines, event_line_ids, "event_id", spread_by="line_id"
        )
    outcome = (
        when(col("released").isNull(), "held")
        .when(col("line_after") != col("line_id"), "superseded")
        .when(col("line_before").isNull(), "inserted")
        .otherwise("replaced")
    )
    return lines.select(
        "line_id", "event_id", outcome.alias("outcome"), "line_before", "line_after"
    )


def purge_withdrawn(
    warehouse: Warehouse,
    lines: DataFrame,
    as_of: datetime | None = None,
    century_split: int | None = None,
) -> None:
    """Move events absent from all of the latest yearly editions in ``lines`` to the audit table."""
    events = warehouse.storm_events()
    latest_editions = materialize_lookup(
        lines.groupBy("file_year").agg(F.max("file_created").alias("file_created"))
    )
    if latest_editions.isEmpty() and events.partitions():
        raise ValueError(
            "without any lines, every stored event would count as withdrawn"
        )
    matches_edition = struct(*EDITION_KEYS) == col("edition")
    latest_lines = lines.join(
        latest_editions.select(struct(*EDITION_KEYS).alias("edition")),
        matches_edition,
        "left_semi",
    )
    unmatched_events = events.read().join(
        latest_lines.select("event_id").distinct(), "event_id", "left_anti"
    )
    withdrawn = materialize(unmatched_events.select("event_id", PARTITION))

    if affected_partitions := [
        partition for (partition,) in withdrawn.select(PARTITION).distinct().collect()
    ]:
        stored_events = events.read(partitions=affected_partitions)
        withdrawn_ids = broadcast_if_small(withdrawn.select("event_id"))
        warehouse.storm_events("audit").upsert(
            stored_events.join(withdrawn_ids, "event_id", "left_semi")
        )
        events.replace_partitions(
            stored_events.join(withdrawn_ids, "event_id", "left_anti").select(
                stored_events.columns
            ),
            affected_partitions,
        )
    update_cleaned(warehouse, as_of, century_split)


def summarize_purge(before: DataFrame, after: DataFrame) -> DataFrame:
    """Total the cleaned storms' removed and remaining events, deaths and damage by year and state."""
    removed = before.join(after, "event_id", "left_anti")
    labeled_storms = union_by_name(
        [
            removed.withColumn("side", lit("removed")),
            after.withColumn("side", lit("left")),
        ]
    )
    deaths = col("deaths_direct")
    damage = col("damage_total_usd")
    metrics = {"events_{}": lit(1), "deaths_{}": deaths, "damage_{}_usd": damage}
    return labeled_storms.groupBy("event_year", "state_name").agg(
        *(
            total(when(col("side") == side, metric)).alias(name_template.format(side))
            for name_template, metric in metrics.items()
            for side in ("removed", "left")
        )
    )


def _read_rejected_lines(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.storm_quarantine()
        .read()
        .filter("size(_errors) > 0")
        .drop(*FLAG_COLUMNS.values())
    )
