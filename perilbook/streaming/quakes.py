"""Live earthquake tables. Each function consumes a stream of sightings and returns the updated table."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, unix_date, window

from perilbook.functions.places import state_of_place
from perilbook.functions.times import utc_date
from perilbook.operators.keyed import (
    materialize_lookup,
    union_by_name,
    drop_metadata_columns,
)
from perilbook.operators.sessions import exceeds_gap, with_session_start
from perilbook.plans.feeds.cleaning import SIGHTING_ORDER
from perilbook.plans.states import filter_known_states
from perilbook.sources.scratch import cached
from perilbook.sources.tables import (
    KeyedTable,
    LatestTable,
    VersionedTable,
    create_empty_df,
)
from perilbook.streaming.sinks import for_each_batch, upsert_changes
from perilbook.warehouse import Warehouse


def update_catalog(warehouse: Warehouse, sightings: DataFrame) -> DataFrame:
    """Upsert the latest sighting of each quake. Late-arriving snapshots never overwrite newer ones.

    The table is partitioned by last-seen date, so a micro-batch rewrites only recent partitions.
    """
    table = LatestTable(
        warehouse.folder("live/quakes"),
        ["id"],
        _epoch_day("fetched_at"),
        SIGHTING_ORDER,
    )
    return upsert_changes(sightings, table, warehouse.checkpoint("live/quakes"))


def update_sliding_windows(
    warehouse: Warehouse,
    sightings: DataFrame,
    states: DataFrame,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> DataFrame:
    """Update the exact distinct quake count and maximum magnitude per state and sliding window.

    Streaming queries do not support distinct aggregations, so rows are deduplicated and then counted.
    Each sighting contributes its ID and its magnitude as separate fact rows, and each fact is aggregated
    into every window that contains it.
    """
    facts = _build_window_facts(_locate_sightings(sightings, states), length, slide)
    windows = (
        facts.dropDuplicates()
        .withColumn("span", window("since", length, slide))
        .filter("until <= span.end")
        .groupBy(
            "state_abbr",
            expr("span.start AS window_start"),
            expr("span.end AS window_end"),
        )
        .agg(count("id").alias("quakes"), F.max("mag").alias("max_magnitude"))
    )
    table_name = "live/quake_windows"
    partition_day = _epoch_day("window_start")
    table = KeyedTable(
        warehouse.folder(table_name), ["state_abbr", "window_start"], partition_day
    )
    # Repartition by day: stateful streams have no AQE to rebalance the write, so every task would write a
    # file per day. Partitions stay small, with one row per state and window regardless of quake volume.
    return upsert_changes(
        windows.repartition(partition_day), table, warehouse.checkpoint(table_name)
    )


def update_swarms(
    warehouse: Warehouse,
    sightings: DataFrame,
    states: DataFrame,
    gap: timedelta = timedelta(minutes=30),
    min_quakes: int = 3,
) -> DataFrame:
    """Update quake sessions per state and return those with at least ``min_quakes`` distinct quakes.

    Spark's built-in session window would hold all of a state's sessions and their IDs in one task. Instead,
    deduplicated events are stored in a table, and each micro-batch recomputes only the affected time range.
    """
    keys = ["state_abbr", "event_time", "id", "mag"]
    events = KeyedTable(
        warehouse.folder("live/quake_shocks"), keys, _epoch_day("event_time")
    )
    sessions = VersionedTable(
        warehouse.folder("live/quake_sessions"), partition_by="_day"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            events.upsert(batch_df.distinct())
            if sessions.version() is None:
                sessions.replace(_sessionize(events.read(), gap))
            else:
                _recompute_sessions(sessions, events, batch_df, gap)

    located = _locate_sightings(sightings, states)
    for_each_batch(located, process_batch, warehouse.checkpoint("live/quake_sessions"))
    if sessions.version() is None:
        process_batch(create_empty_df(warehouse.spark, located.schema), 0)
    return drop_metadata_columns(sessions.read()).filter(col("quakes") >= min_quakes)


def _epoch_day(timestamp_col: str) -> Column:
    return unix_date(utc_date(col(timestamp_col)))


def _locate_sightings(sightings: DataFrame, states: DataFrame) -> DataFrame:
    located = filter_known_states(sightings, states, state_of_place(col("place")))
    return located.select("state_abbr", "event_time", "id", "mag")


def _build_window_facts(events: DataFrame, length: str, slide: str) -> DataFrame:
    """Expand each sighting into an ID row spanning each of its windows and one magnitude row at its event time.

    A revised event time can move a quake between windows, so IDs must be deduplicated per window.
    Duplicates do not affect a maximum, so magnitudes need not be shuffled and kept in state for every window.
    """
    stack_expr = (
        "stack(2, span.start, span.end, id, NULL, event_time, event_time, NULL, mag)"
    )
    return (
        events.withColumn("step", window("event_time", slide))
        .withColumn("span", window("event_time", length, slide))
        .selectExpr(
            "state_abbr",
            f"{stack_expr} AS (since, until, id, mag)",
            "span.start = step.start AS is_last",
        )
        .filter("mag IS NULL OR is_last")
        .drop("is_last")
    )


def _sessionize(events: DataFrame, gap: timedelta) -> DataFrame:
    return (
        with_session_start(events, ["state_abbr"], "event_time", gap)
        .groupBy("state_abbr", col("session_start").alias("first_time"))
        .agg(
            F.max("event_time").alias("last_time"),
            count_distinct("id").alias("quakes"),
            F.max("mag").alias("max_magnitude"),
        )
        .withColumn("_day", _epoch_day("first_time"))
    )


def _recompute_sessions(
    sessions: VersionedTable, events: KeyedTable, batch_df: DataFrame, gap: timedelta
) -> None:
    """Recompute each state's sessions over the time range covering its new events and the sessions they extend."""

    def get_time_ranges(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        return df.groupBy("state_abbr").agg(
            F.min(start_col).alias("since"), F.max(end_col).alias("until")
        )

    since, until = col("since"), col("until")
    batch_ranges = materialize_lookup(
        get_time_ranges(batch_df, "event_time", "event_time")
    )
    is_outside_gap = exceeds_gap(col("last_time"), since, gap) | exceeds_gap(
        until, col("first_time"), gap
    )
    session_ranges = get_time_ranges(
        sessions.read().join(batch_ranges, "state_abbr").filter(~is_outside_gap),
        "first_time",
        "last_time",
    )
    affected_ranges = materialize_lookup(
        get_time_ranges(union_by_name([batch_ranges, session_ranges]), "since", "until")
    )
    day_bounds = (
        affected_ranges.select(_epoch_day("since"), _epoch_day("until"))
        .distinct()
        .collect()
    )
    affected_days = [
        day
        for day in events.partitions()
        if any(first <= day <= last for first, last in day_bounds)
    ]
    if not affected_days:
        return

    existing = sessions.read(partitions=affected_days).join(
        affected_ranges, "state_abbr", "left"
    )
    unchanged = existing.filter(
        since.isNull() | ~col("first_time").between(since, until)
    ).drop("since", "until")
    affected_events = (
        events.read(partitions=affected_days)
        .join(affected_ranges, "state_abbr")
        .filter("event_time BETWEEN since AND until")
    )
    sessions.replace_partitions(
        union_by_name([unchanged, _sessionize(affected_events, gap)]), affected_days
    )
