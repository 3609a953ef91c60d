"""Casualties and damage of cleaned storm events, by event type, episode, state and outbreak."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from perilbook.functions.columns import total, sum_columns
from perilbook.functions.impact import round_score
from perilbook.functions.sphere import is_valid_lat_lon
from perilbook.operators.keyed import top_per_key, with_group_aggregates
from perilbook.operators.ordered import running_totals, split_into_blocks
from perilbook.operators.proximity import point, with_cluster
from perilbook.plans.states import with_state_by_name
from perilbook.sources.scratch import materialize

QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}


def _severity_order() -> list[Column]:
    """Return sort keys for descending severity, breaking ties by lowest event id."""
    return [-round_score(col("severity_score")), col("event_id")]


def aggregate_impact_by_type(storms: DataFrame) -> DataFrame:
    """Aggregate events, casualties, damage and share of annual damage per year and event type."""
    type_totals = storms.groupBy("event_year", "event_type").agg(
        count("*").alias("events"),
        (total("deaths_direct") + total("deaths_indirect")).alias("deaths"),
        (total("injuries_direct") + total("injuries_indirect")).alias("injuries"),
        *(
            total(f"damage_{suffix}").alias(suffix)
            for suffix in ("property_usd", "crops_usd", "total_usd")
        ),
    )
    annual_damage = F.sum("total_usd").over(Window.partitionBy("event_year"))
    return type_totals.withColumn(
        "damage_share", try_divide("total_usd", annual_damage)
    )


def summarize_episodes(storms: DataFrame) -> DataFrame:
    """Summarize each ``episode_id``: time span, state count, impact, most frequent type and worst event.

    Grouping sets aggregate by event type and by state in one pass. Both aggregation steps use partial
    (map-side) aggregation, so even a very large episode stays distributed across tasks.
    """
    grouping_sets = [["episode_id", "event_type"], ["episode_id", "state_name"]]
    subtotals = (
        storms.filter("episode_id IS NOT NULL")
        .groupingSets(grouping_sets, "episode_id", "event_type", "state_name")
        .agg(
            (grouping("event_type") == 0).alias("by_kind"),
            count("*").alias("events"),
            F.min("begin_time").alias("first_begin"),
            F.max(coalesce("end_time", "begin_time")).alias("last_end"),
            *sum_columns("deaths_direct", "damage_total_usd"),
            F.min(struct(*_severity_order())).alias("worst"),
        )
    )

    def when_by_type(value: Column) -> Column:
        return when(col("by_kind"), value)

    return subtotals.groupBy("episode_id").agg(
        F.sum(when_by_type(col("events"))).alias("events"),
        count("state_name").alias("states"),
        F.min("first_begin").alias("first_begin"),
        F.max("last_end").alias("last_end"),
        *(
            F.sum(when_by_type(col(name))).alias(name)
            for name in ("deaths_direct", "damage_total_usd")
        ),
        F.min(when_by_type(struct(-col("events"), "event_type")))["event_type"].alias(
            "main_type"
        ),
        F.min("worst")["event_id"].alias("worst_event_id"),
    )


def get_most_severe_by_state_and_year(
    storms: DataFrame, states: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` most severe events for each state and year."""
    keys = ["state_abbr", "event_year"]
    top_events = top_per_key(
        with_state_by_name(storms, states), keys, _severity_order(), top_n
    )
    return top_events.select(
        *keys, "position", "event_id", "event_type", "begin_time", "severity_score"
    )


def aggregate_yearly_state_totals(
    storms: DataFrame, states: DataFrame, *extra_keys: str
) -> DataFrame:
    """Aggregate events, direct deaths and damage per state and year."""
    grouped = with_state_by_name(storms, states).groupBy(
        "state_abbr", "event_year", *extra_keys
    )
    return grouped.agg(
        count("*").alias("events"), *sum_columns("deaths_direct", "damage_total_usd")
    )


def compute_loss_exceedance(storms: DataFrame) -> DataFrame:
    """Rank damaging events by descending loss, with annual exceedance frequency and cumulative share."""
    loss = col("loss_usd")
    rounded_loss = F.round("damage_total_usd", 2).alias("loss_usd")
    losses = materialize(storms.select("event_id", "event_year", rounded_loss))
    year_count = losses.agg(count_distinct("event_year")).scalar()

    sort_keys = [loss.desc(), "event_id"]
    blocks = split_into_blocks(losses.filter(loss > 0).drop("event_year"), sort_keys)
    ranked = running_totals(blocks, sort_keys, {"position": lit(1), "so_far": loss})
    is_last = col("position") == col("position_total")
    share = when(is_last, 1.0).otherwise(
        least(col("so_far") / col("so_far_total"), lit(1.0))
    )
    return with_group_aggregates(
        ranked, "loss_usd", F.max("position").alias("reached")
    ).select(
        "event_id",
        loss,
        "position",
        share.alias("cumulative_share"),
        (col("reached") / year_count).alias("events_per_year"),
    )


def estimate_loss_quantiles(
    storms: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Compute approximate loss quantiles of damaging storms per event type, using bounded-size sketches."""
    estimates = percentile_approx(
        "damage_total_usd", list(QUANTILES.values()), round(1 / relative_error)
    )
    return (
        storms.filter("damage_total_usd > 0")
        .groupBy("event_type")
        .agg(
            count("*").alias("events"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("damage_total_usd").alias("max_usd"),
        )
    )


def find_outbreaks(
    storms: DataFrame,
    radius_km: float = 50.0,
    window: timedelta = timedelta(hours=1),
    min_events: int = 3,
) -> DataFrame:
    """Cluster events in space and time and total their impact. Requires ``begin_lat`` and ``begin_lon``."""
    latitude = col("begin_lat")
    longitude = col("begin_lon")
    geolocated = storms.filter(is_valid_lat_lon(latitude, longitude)).select(
        "event_id",
        "state_name",
        "begin_time",
        "deaths_direct",
        "damage_total_usd",
        point(latitude, longitude, col("begin_time")).alias("point"),
    )
    clusters = (
        with_cluster(geolocated, radius_km, window)
        .groupBy("cluster")
        .agg(
            F.min("event_id").alias("outbreak_id"),
            count("*").alias("events"),
            count_distinct("state_name").alias("states"),
            F.min("begin_time").alias("first_begin"),
            F.max("begin_time").alias("last_begin"),
            *sum_columns("deaths_direct", "damage_total_usd"),
        )
    )
    return clusters.filter(col("events") >= min_events).drop("cluster")
