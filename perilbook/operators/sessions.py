"""Sessionization and gap detection for timestamped rows.

Both bucket time into slots as long as the maximum gap. A longer gap cannot fall within a slot, so
the window that detects gaps processes one row per slot, regardless of the input row count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lag,
    unix_micros,
    when,
    zeroifnull,
)

from perilbook.functions.times import to_micros, time_slot_index
from perilbook.operators.ordered import rows_before, cumulative_frame


def exceeds_gap(start: Column, end: Column, max_gap: timedelta) -> Column:
    """Return whether the time from ``start`` to ``end`` exceeds ``max_gap``."""
    return unix_micros(end) - unix_micros(start) > to_micros(max_gap)


def with_session_start(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap: timedelta
) -> DataFrame:
    """Add ``session_start``, the first timestamp of the row's session. Gaps over ``max_gap`` split sessions."""
    slotted = df.withColumn("_slot", time_slot_index(col(time_col), max_gap))
    slots = slotted.groupBy(*keys, "_slot").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    key_window = Window.partitionBy(*keys).orderBy("_slot")
    is_same_session = ~exceeds_gap(lag("last").over(key_window), col("first"), max_gap)
    session_starts = slots.withColumn(
        "start", when(is_same_session, None).otherwise(col("first"))
    ).select(
        *keys,
        "_slot",
        F.max("start").over(cumulative_frame(key_window)).alias("session_start"),
    )
    return slotted.join(session_starts, [*keys, "_slot"]).drop("_slot")


def find_success_gaps(
    attempts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    success_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Find the gaps longer than ``max_gap`` between consecutive successes for each key.

    Returns the keys, ``gap_start``, ``gap_end`` and the number of ``failures`` strictly between them.
    """
    timestamp = col(time_col)
    is_success = col(success_col)
    per_timestamp = attempts.groupBy(*keys, time_col).agg(
        bool_or(is_success).alias(success_col), count_if(~is_success).alias("failures")
    )
    slot_window = Window.partitionBy(*keys, "_slot")
    with_bounds = per_timestamp.withColumn(
        "_slot", time_slot_index(timestamp, max_gap)
    ).withColumns(
        {
            "first": F.min(when(is_success, timestamp)).over(slot_window),
            "last": F.max(when(is_success, timestamp)).over(slot_window),
        }
    )

    def sum_failures_where(condition: Column) -> Column:
        return F.sum(when(condition, col("failures")).otherwise(0))

    slots = with_bounds.groupBy(*keys, "_slot", "first", "last").agg(
        F.sum("failures").alias("failures"),
        sum_failures_where(timestamp < col("first")).alias("before_first"),
        sum_failures_where(timestamp <= col("last")).alias("up_to_last"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_slot")
    prior_failures = col("earlier")
    return (
        slots.withColumn(
            "earlier", zeroifnull(F.sum("failures").over(rows_before(key_window)))
        )
        .filter(col("first").isNotNull())
        .select(
            *keys,
            lag("last").over(key_window).alias("gap_start"),
            col("first").alias("gap_end"),
            (
                prior_failures
                + col("before_first")
                - lag(prior_failures + col("up_to_last")).over(key_window)
            ).alias("failures"),
        )
        .filter(exceeds_gap(col("gap_start"), col("gap_end"), max_gap))
    )
