"""Daily job: load the state dimension, then rebuild or incrementally refresh the rollup table.

The rollup's metadata (``notes``) stores a watermark per cleaned table and a hash of the state dimension.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, current_timestamp, xxhash64

from perilbook.plans.activity.rollup import (
    CleanedSources,
    changed_days,
    aggregate_daily_measures,
    has_activity,
)
from perilbook.plans.activity.sketches import daily_id_sketches
from perilbook.plans.feeds.cleaning import FEEDS
from perilbook.plans.states import build_state_dimension, with_state_name
from perilbook.sources.extracts import read_state_list
from perilbook.sources.tables import NO_LOAD
from perilbook.warehouse import Warehouse

Watermarks = Mapping[str, int | None]


def run_daily_job(
    warehouse: Warehouse,
    states_csv: str,
    cleaned_sources: CleanedSources | None = None,
    full_refresh: bool = False,
) -> None:
    """Load the state dimension and refresh the rollup, or rebuild it from ``cleaned_sources`` if given."""
    load_states(warehouse, states_csv)
    if cleaned_sources is None:
        refresh_rollup(warehouse, full_refresh)
    else:
        _overwrite_rollup(warehouse, cleaned_sources, {})


def load_states(warehouse: Warehouse, states_csv: str) -> None:
    """Overwrite the state dimension in the silver and gold layers."""
    states = build_state_dimension(read_state_list(warehouse.spark, states_csv))
    for layer in ("silver", "gold"):
        warehouse.states(layer).replace(states)


def refresh_rollup(warehouse: Warehouse, full_refresh: bool = False) -> None:
    """Upsert the days that changed in the cleaned tables, and delete those with no remaining activity.

    The result matches a full rebuild, which is the fallback if the rollup has no watermarks for these
    tables or the state dimension has changed. Nothing is written if the inputs are unchanged.
    """
    table = warehouse.rollup()
    states = warehouse.states().read()
    previous = table.notes()
    current = _current_marks(warehouse)
    if full_refresh or not previous or previous["states"] != current["states"]:
        _overwrite_rollup(warehouse, _read_increment(warehouse, {}, current), current)
    elif previous != current:
        years = _changed_storm_years(warehouse, previous, current)
        days = changed_days(
            table.read(), _read_increment(warehouse, previous, current), years, states
        )
        table.upsert(_to_rollup_rows(days, states), current, keep=has_activity())


def store_id_sketches(
    warehouse: Warehouse, sightings: CleanedSources, states: DataFrame
) -> None:
    """Overwrite the daily sketches used for approximate distinct counts of earthquakes and alerts."""
    warehouse.id_sketches().replace(daily_id_sketches(sightings, states))


def _current_marks(warehouse: Warehouse) -> Watermarks:
    return {feed.source: warehouse.sightings(feed).last_load() for feed in FEEDS} | {
        "storms": warehouse.storms().current().number,
        "states": warehouse.states().read().agg(bit_xor(xxhash64("*"))).first()[0],
    }


def _read_increment(
    warehouse: Warehouse, previous: Watermarks, current: Watermarks
) -> CleanedSources:
    """Read the data between two watermarks. Loads ingested concurrently are left for the next refresh."""
    feed_increments = {
        feed.source: warehouse.sightings(feed).read(
            previous.get(feed.source, NO_LOAD), current[feed.source]
        )
        for feed in FEEDS
    }
    storms = warehouse.storms()
    years = _changed_storm_years(warehouse, previous, current)
    return feed_increments | {
        "storms": storms.read(storms.version(current["storms"]), years)
    }


def _changed_storm_years(
    warehouse: Warehouse, previous: Watermarks, current: Watermarks
) -> list[int]:
    storms = warehouse.storms()
    previous_version = storms.version(previous["storms"]) if previous else None
    return storms.partitions_changed(
        previous_version, until=storms.version(current["storms"])
    )


def _overwrite_rollup(
    warehouse: Warehouse, cleaned_sources: CleanedSources, watermarks: Watermarks
) -> None:
    states = warehouse.states().read()
    warehouse.rollup().replace(
        _to_rollup_rows(aggregate_daily_measures(cleaned_sources, states), states),
        watermarks,
    )


def _to_rollup_rows(days: DataFrame, states: DataFrame) -> DataFrame:
    return with_state_name(days, states).withColumn(
        "_refreshed_at", current_timestamp()
    )
