"""Daily rollup of earthquakes, alerts and storms by state and UTC date.

Each source is filtered to the records that map to a state. These are unioned and aggregated together,
which needs one shuffle of partial aggregates and no join between sources. Also supports streaming.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, struct, when, year

from perilbook.functions.columns import any_of
from perilbook.functions.impact import is_severe
from perilbook.functions.places import state_of_place
from perilbook.functions.times import utc_date
from perilbook.operators.keyed import union_by_name, drop_metadata_columns
from perilbook.plans.feeds.cleaning import FEEDS, get_latest_sightings
from perilbook.plans.states import (
    filter_known_states,
    with_state_by_name,
    with_state_name,
)

KEYS = ("state_abbr", "activity_date")

# Cleaned DataFrames keyed by source: any subset of "earthquakes", "alerts" and "storms".
CleanedSources = Mapping[str, DataFrame]

# The sum is a decimal, so a mean on a rounding boundary rounds the same regardless of row order.
_MEAN_MAGNITUDE = "double(round(try_divide(_magnitude_sum, earthquake_count), 2))"


@dataclass(frozen=True)
class Hazard:
    """Rollup configuration for one source. The first measure must be its record count."""

    time: str
    locate: Callable[[DataFrame, DataFrame], DataFrame]
    inputs: tuple[str, ...]
    measures: Mapping[str, str]

    @property
    def count(self) -> str:
        """The name of the measure that counts the source's records."""
        return next(iter(self.measures))


def _locate_quakes(quakes: DataFrame, states: DataFrame) -> DataFrame:
    return filter_known_states(quakes, states, state_of_place(col("place")))


def _locate_alerts(alerts: DataFrame, states: DataFrame) -> DataFrame:
    flagged_alerts = alerts.withColumn("severe", is_severe(col("severity")))
    return filter_known_states(flagged_alerts, states, col("state_abbr"))


HAZARDS = {
    "earthquakes": Hazard(
        time="event_time",
        locate=_locate_quakes,
        inputs=("mag",),
        measures={
            "earthquake_count": "count_if(source = 'earthquakes')",
            "_magnitude_sum": "sum(CAST(mag AS decimal(18, 16)))",
            "avg_magnitude": _MEAN_MAGNITUDE,
            "max_magnitude": "max(mag)",
        },
    ),
    "alerts": Hazard(
        time="effective",
        locate=_locate_alerts,
        inputs=("severe",),
        measures={
            "alert_count": "count_if(source = 'alerts')",
            "severe_alert_count": "count_if(severe)",
        },
    ),
    "storms": Hazard(
        time="begin_time",
        locate=with_state_by_name,
        inputs=("damage_total_usd", "deaths_direct", "severity_score"),
        measures={
            "storm_event_count": "count_if(source = 'storms')",
            "storm_damage_total_usd": "zeroifnull(sum(damage_total_usd))",
            "storm_deaths_direct": "zeroifnull(sum(deaths_direct))",
            "storm_severity_score_sum": "zeroifnull(sum(severity_score))",
        },
    ),
}

COUNT_COLUMNS = tuple(hazard.count for hazard in HAZARDS.values())
MEASURES = tuple(name for hazard in HAZARDS.values() for name in hazard.measures)


def deduplicate_sources(sources: CleanedSources) -> CleanedSources:
    """Return all three sources, keeping only the latest sighting of each quake and alert."""
    return {
        **sources,
        **{feed.source: get_latest_sightings(sources[feed.source]) for feed in FEEDS},
    }


def locate_records(
    sources: CleanedSources, states: DataFrame, *extra_columns: str
) -> DataFrame:
    """Union the records that map to a state, selecting ``source``, state, date and measure inputs."""

    def locate_source(source: str) -> DataFrame:
        hazard = HAZARDS[source]
        return hazard.locate(sources[source], states).select(
            lit(source).alias("source"),
            "state_abbr",
            utc_date(col(hazard.time)).alias("activity_date"),
            *hazard.inputs,
            *extra_columns,
        )

    return union_by_name(map(locate_source, sources))


def aggregate_daily_measures(sources: CleanedSources, states: DataFrame) -> DataFrame:
    """Aggregate the given sources' measures for each state and date with at least one record.

    ``_magnitude_sum`` is included so that ``changed_days`` can update the mean without losing precision.
    """
    measures = {
        name: sql
        for source in sources
        for name, sql in HAZARDS[source].measures.items()
    }
    grouped = locate_records(sources, states).groupBy(*KEYS)
    return grouped.agg(*(expr(sql).alias(name) for name, sql in measures.items()))


def daily_activity(sources: CleanedSources, states: DataFrame) -> DataFrame:
    """Build the daily rollup of the given sources, including state names."""
    return with_state_name(
        drop_metadata_columns(aggregate_daily_measures(sources, states)), states
    )


def has_activity() -> Column:
    """Return a predicate matching rollup rows with any positive record count."""
    return any_of(col(name) > 0 for name in COUNT_COLUMNS)


def changed_days(
    stored: DataFrame, news: CleanedSources, storm_years: list[int], states: DataFrame
) -> DataFrame:
    """Return updated ``aggregate_daily_measures`` rows for the states and dates that ``news`` changes.

    ``news`` holds both feeds' sightings since the last refresh. These are added to ``stored``, so older
    sightings are never reread. Corrections can move or invalidate a storm event, so ``storms`` must hold
    all events in ``storm_years`` and overwrites those years' measures. This may leave a day with no activity.
    """
    incoming = aggregate_daily_measures(news, states)
    column_types = dict(stored.dtypes)
    old, new = col("old"), col("new")

    def get_or_zero(measures: Column, name: str) -> Column:
        return coalesce(measures[name], lit(0).cast(column_types[name]))

    additive = (
        "earthquake_count",
        "_magnitude_sum",
        "alert_count",
        "severe_alert_count",
    )
    updates = {
        name: (get_or_zero(old, name) + get_or_zero(new, name)).cast(column_types[name])
        for name in additive
    }
    is_recomputed_year = year("activity_date").isin(storm_years)
    for name in HAZARDS["storms"].measures:
        updates[name] = when(is_recomputed_year, get_or_zero(new, name)).otherwise(
            get_or_zero(old, name)
        )

    return (
        stored.select(*KEYS, struct(*MEASURES).alias("old"))
        .join(incoming.select(*KEYS, struct("*").alias("new")), list(KEYS), "full")
        .filter(
            any_of(value != get_or_zero(old, name) for name, value in updates.items())
        )
        .withColumns(
            updates
            | {"max_magnitude": greatest(old["max_magnitude"], new["max_magnitude"])}
        )
        .withColumn("avg_magnitude", expr(_MEAN_MAGNITUDE))
        .select(*KEYS, *MEASURES)
    )


def compare_rollups(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the refreshed measures with a ``status`` of added, kept or removed (null measures)."""
    status = (
        when(col("was").isNull(), "added")
        .when(col("is").isNull(), "removed")
        .otherwise("kept")
    )
    old = before.select(*KEYS, lit(True).alias("was"))
    new = after.withColumn("is", lit(True))
    compared = old.join(new, list(KEYS), "full").select(
        *KEYS, status.alias("status"), *MEASURES
    )
    return drop_metadata_columns(compared)
