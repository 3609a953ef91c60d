"""Earthquakes that belong together: aftershocks and chained sequences."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from perilbook.operators.keyed import with_group_aggregates
from perilbook.operators.predecessors import EVENT_KEYS, aggregate_stronger_predecessors
from perilbook.operators.proximity import point, with_cluster
from perilbook.sources.scratch import materialize


def _with_points(quakes: DataFrame) -> DataFrame:
    """The id, magnitude and time of each quake, and its epicentre and time as a ``point``."""
    spot = point(col("latitude"), col("longitude"), col("event_time"))
    return quakes.select("id", "mag", "event_time", spot.alias("point"))


def _strength_sort_key() -> Column:
    """Least for the strongest quake, then the earliest, then the least id."""
    return struct((-col("mag")).alias("weakness"), "event_time", "id")


def flag_aftershocks(
    quakes: DataFrame, radius_km: float = 10.0, window: timedelta = timedelta(hours=24)
) -> DataFrame:
    """For each quake, the stronger ones shortly before it and nearby: how many, and the strongest."""
    # As a plain number, the strongest trigger is found in a hash table, without sorting.
    by_strength = (
        materialize(_with_points(quakes))
        .orderBy(_strength_sort_key())
        .withColumnRenamed("mag", "strength")
    )
    ranked = materialize(by_strength.withColumn("rank", monotonically_increasing_id()))
    # Reports of one shock under several ids are compared once.
    reports = ranked.groupBy("point", "strength")
    shocks = materialize(
        reports.agg(count("*").alias("weight"), F.min("rank").alias("rank"))
    )

    mainshocks = ranked.select("rank", col("id").alias("mainshock_id"))
    triggers = aggregate_stronger_predecessors(shocks, radius_km, window).join(
        mainshocks, "rank"
    )
    flagged = ranked.select("id", "point.*", "strength").join(
        triggers, EVENT_KEYS, "left"
    )
    return flagged.select(
        "id",
        col("weight").isNotNull().alias("is_aftershock"),
        zeroifnull("weight").alias("trigger_count"),
        "mainshock_id",
    )


def cluster_sequences(
    quakes: DataFrame, radius_km: float = 10.0, window: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Each quake's chain of neighbours in space and time, named after its strongest shock."""
    members = with_group_aggregates(
        with_cluster(_with_points(quakes), radius_km, window),
        "cluster",
        F.min(_strength_sort_key())["id"].alias("sequence_id"),
        count("*").alias("sequence_size"),
        F.min("event_time").alias("sequence_start"),
    )
    return members.select("id", "sequence_id", "sequence_size", "sequence_start")
