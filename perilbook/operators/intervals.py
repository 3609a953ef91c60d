"""Sweep-line operators for time intervals.

Intervals have timestamp columns ``start`` (inclusive) and ``end`` (exclusive, later than
``start``). The operators sort and count within each key and day instead of using a range join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    last,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from perilbook.functions.columns import sum_columns
from perilbook.functions.times import DAY, time_slot_index
from perilbook.operators.keyed import union_by_name
from perilbook.operators.ordered import rows_before, cumulative_frame
from perilbook.sources.scratch import materialize


def _explode_markers(*markers: dict[str, Column]) -> Column:
    """Generate one row per marker. All markers must have the same column names."""
    structs = [
        struct(*(value.alias(name) for name, value in marker.items()))
        for marker in markers
    ]
    return inline(array(*structs))


def _with_day(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("_day", time_slot_index(col(time_col), DAY))


def _explode_by_day(intervals: DataFrame, points: DataFrame) -> DataFrame:
    """Explode each interval into one row per day, limited to the ``_day`` range of ``points``."""
    min_day, max_day = (
        lit(day or 0) for day in points.agg(F.min("_day"), F.max("_day")).first()
    )
    start_day = greatest(time_slot_index(col("start"), DAY), min_day)
    end_day = least(time_slot_index(col("end"), DAY), max_day)
    return intervals.withColumn(
        "_day", explode(when(start_day <= end_day, sequence(start_day, end_day)))
    )


def _merge_intervals_pass(
    intervals: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Run one gaps-and-islands pass of ``merge_intervals``. Starts must be unique within a key."""
    window = Window.partitionBy(*keys).orderBy("start")
    has_gap = col("start") > F.max("end").over(rows_before(window))
    return (
        intervals.withColumn("_break", has_gap)
        .withColumn("_spell", count_if("_break").over(cumulative_frame(window)))
        .groupBy(*keys, "_spell")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *sum_columns(*sum_cols),
        )
        .drop("_spell")
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge overlapping or adjacent intervals per key, summing ``sum_cols``.

    Intervals are merged by start, then by day, so the final pass only sees each day's merged intervals.
    """
    merged_by_start = intervals.groupBy(*keys, "start").agg(
        F.max("end").alias("end"), *sum_columns(*sum_cols)
    )
    merged_by_day = _merge_intervals_pass(
        _with_day(merged_by_start, "start"), [*keys, "_day"], sum_cols
    )
    return _merge_intervals_pass(merged_by_day, keys, sum_cols)


def peak_overlap(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's ``intervals`` count, ``peak`` concurrency and earliest peak time ``peak_at``."""
    markers = _explode_markers(
        {"at": col("start"), "change": lit(1), "intervals": lit(1)},
        {"at": col("end"), "change": lit(-1), "intervals": lit(0)},
    )
    deltas = (
        intervals.select(*keys, markers)
        .groupBy(*keys, "at")
        .agg(*sum_columns("change", "intervals"))
    )

    def aggregate_peaks(levels: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return levels.groupBy(*group_cols).agg(
            *sum_columns("change", "intervals"),
            F.max("level").alias("level"),
            min_by("at", struct(-col("level"), "at")).alias("at"),
        )

    intraday_frame = cumulative_frame(Window.partitionBy(*keys, "_day").orderBy("at"))
    deltas_with_day = _with_day(deltas, "at")
    daily_peaks = aggregate_peaks(
        deltas_with_day.withColumn("level", F.sum("change").over(intraday_frame)),
        [*keys, "_day"],
    )
    day_start_level = F.sum("change").over(
        rows_before(Window.partitionBy(*keys).orderBy("_day"))
    )
    peaks = aggregate_peaks(
        daily_peaks.withColumn("level", col("level") + zeroifnull(day_start_level)),
        keys,
    )
    return peaks.select(
        *keys, "intervals", col("level").alias("peak"), col("at").alias("peak_at")
    )


def with_covering_intervals(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add ``covering``, the number of same-key intervals containing each point, and ``earliest``.

    Intervals must have an ``id``. ``earliest`` is the minimum ``(start, id)`` of the covering
    intervals, or null if there are none. Identical points and intervals are collapsed for the sweep.
    """
    points_with_day = materialize(_with_day(points, time_col))
    day_window = Window.partitionBy(*keys, "_day")
    distinct_intervals = intervals.groupBy(*keys, "start", "end").agg(
        count("*").alias("n"), F.min("id").alias("id")
    )
    # An interval becomes the earliest once all preceding intervals have ended.
    prev_max_end = F.max("end").over(rows_before(day_window.orderBy("start", "id")))
    daily_intervals = _explode_by_day(distinct_intervals, points_with_day).withColumn(
        "leads_from", greatest("start", prev_max_end)
    )
    earliest_interval = when(col("leads_from") < col("end"), struct("start", "id"))
    markers = _explode_markers(
        {time_col: col("start"), "_change": col("n"), "earliest": lit(None)},
        {time_col: col("end"), "_change": -col("n"), "earliest": lit(None)},
        {time_col: col("leads_from"), "_change": lit(0), "earliest": earliest_interval},
    )
    sweep_frame = cumulative_frame(
        day_window.orderBy(time_col, asc_nulls_last("_change"))
    )
    coverage_cols = {
        "covering": F.sum("_change").over(sweep_frame),
        "earliest": last("earliest", ignorenulls=True).over(sweep_frame),
    }
    covered_points = (
        union_by_name(
            [
                points_with_day.select(*keys, "_day", time_col).distinct(),
                daily_intervals.select(*keys, "_day", markers),
            ]
        )
        .withColumns(coverage_cols)
        .filter("_change IS NULL AND covering > 0")
        .select(*keys, time_col, *coverage_cols)
    )
    return (
        points_with_day.join(covered_points, [*keys, time_col], "left")
        .fillna(0, "covering")
        .select(*points.columns, *coverage_cols)
    )


def coverage_by_group(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Count ``hits`` and distinct covered ``points`` for each interval group with at least one hit.

    A hit is an ``id`` with an interval that covers a point of the same key. An id may appear under
    several keys, with one interval in each. ``intervals`` is read twice.
    """
    partition_cols = [*keys, "_day"]
    point_counts = materialize(
        _with_day(points, time_col)
        .groupBy(*partition_cols, time_col)
        .agg(count("*").alias("points"))
    )
    endpoints = _explode_by_day(intervals, point_counts).select(
        *partition_cols,
        *group_cols,
        "id",
        explode(array("start", "end")).alias(time_col),
    )
    timeline = (
        union_by_name([endpoints.select(*partition_cols, time_col), point_counts])
        .groupBy(*partition_cols, time_col)
        .agg(*sum_columns("points"))
    )
    preceding_count = F.sum("points").over(
        rows_before(Window.partitionBy(*partition_cols).orderBy(time_col))
    )
    # With each partition's points numbered in time order, an interval covers those in (low, high].
    ranges = materialize(
        endpoints.join(
            timeline.withColumn("passed", zeroifnull(preceding_count)),
            [*partition_cols, time_col],
        )
        .groupBy(*partition_cols, *group_cols, "id")
        .agg(F.min("passed").alias("low"), F.max("passed").alias("high"))
        .filter("high > low")
    )
    widest_ranges = ranges.groupBy(*partition_cols, *group_cols, "low").agg(
        F.max("high").alias("high")
    )
    prev_max_high = F.max("high").over(
        rows_before(Window.partitionBy(*partition_cols, *group_cols).orderBy("low"))
    )
    new_point_count = greatest(
        col("high") - greatest("low", prev_max_high), lit(0)
    ).alias("points")
    combined_df = union_by_name(
        [
            ranges.select(*group_cols, "id").distinct(),
            widest_ranges.select(*group_cols, new_point_count),
        ]
    )
    return combined_df.groupBy(*group_cols).agg(
        count("id").alias("hits"), *sum_columns("points")
    )
