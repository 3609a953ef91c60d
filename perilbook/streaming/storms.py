"""Ingest storm extracts as they are staged and incrementally update yearly totals per state."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from perilbook.functions.columns import sum_columns
from perilbook.operators.rules import Rule, filter_flagged_rows
from perilbook.plans.storms.cleaning import (
    prepare_valid_lines,
    clean_storms,
    add_unreadable_value_rule,
)
from perilbook.plans.storms.impact import aggregate_yearly_state_totals
from perilbook.sources.extracts import read_extracts, stream_extracts
from perilbook.sources.folders import Folder
from perilbook.sources.published import (
    group_by_headers,
    read_published_extracts,
    stream_published_files,
)
from perilbook.sources.scratch import cached
from perilbook.sources.tables import KeyedTable, VersionedTable
from perilbook.streaming.sinks import append_batch, for_each_batch
from perilbook.warehouse import Warehouse


def update_yearly_totals(
    warehouse: Warehouse,
    rules: Sequence[Rule],
    states: DataFrame,
    as_of: datetime,
    published_folder: Folder | None = None,
) -> DataFrame:
    """Ingest newly staged or published extracts and return events, deaths and damage per state and year.

    Subtotals are stored for each partition of the event table. Each micro-batch re-aggregates only the
    partitions it rewrote, which retracts the previous contribution of any corrected event.
    """
    events = warehouse.storm_events("live")
    subtotals = VersionedTable(
        warehouse.folder("live/storm_totals"), events.partition_by
    )

    def ingest_stream(
        stream_df: DataFrame,
        source_name: str,
        read_lines: Callable[[DataFrame], DataFrame],
    ) -> None:
        quarantine = warehouse.storm_quarantine(f"live_{source_name}_lines")
        checkpoint = warehouse.checkpoint(f"live/{source_name}_events")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(read_lines(batch_df)) as lines:
                flagged = filter_flagged_rows(
                    lines, add_unreadable_value_rule(rules, lines)
                )
                append_batch(quarantine, flagged, batch_id, checkpoint)
                events.upsert(prepare_valid_lines(lines, rules))
            _refresh_subtotals(subtotals, events, states, as_of)

        for_each_batch(stream_df, process_batch, checkpoint)

    def read_published(files: DataFrame) -> DataFrame:
        return read_published_extracts(
            warehouse.spark, group_by_headers(published_folder, files)
        )

    ingest_stream(stream_extracts(warehouse.staging()), "storm", lambda lines: lines)
    if published_folder:
        ingest_stream(
            stream_published_files(published_folder), "published_storm", read_published
        )
    if events.version() is None:
        events.upsert(
            prepare_valid_lines(read_extracts(warehouse.staging()).limit(0), rules)
        )
    _refresh_subtotals(subtotals, events, states, as_of)
    by_state_year = subtotals.read().groupBy("state_abbr", "event_year")
    return by_state_year.agg(
        *sum_columns("events", "deaths_direct", "damage_total_usd")
    )


def _refresh_subtotals(
    subtotals: VersionedTable, events: KeyedTable, states: DataFrame, as_of: datetime
) -> None:
    """Recompute subtotals for the event partitions that changed since the last refresh.

    A different ``as_of`` can affect which events qualify in any partition, so it triggers a full recompute.
    """
    last_progress = subtotals.notes()
    new_progress = {"events": events.current().number, "as_of": as_of.isoformat()}
    if last_progress == new_progress:
        return
    processed_version = (
        events.version(last_progress["events"])
        if last_progress.get("as_of") == new_progress["as_of"]
        else None
    )
    changed_partitions = events.partitions_changed(processed_version)
    partition_col = events.partition_by
    storms = clean_storms(
        events.read(partitions=changed_partitions), as_of, keep=[partition_col]
    )
    subtotals.replace_partitions(
        aggregate_yearly_state_totals(storms, states, partition_col),
        changed_partitions,
        new_progress,
    )
