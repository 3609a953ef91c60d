"""Reports derived from the daily rollup.

The rollup has at most one row per state and day, regardless of the source record count, so the
window partitions here are bounded by the number of dates or states.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    rank,
    row_number,
    sequence,
    unix_date,
    when,
)

from perilbook.config import load_dataset
from perilbook.functions.columns import sum_columns
from perilbook.functions.impact import round_score
from perilbook.functions.times import first_of_month
from perilbook.plans.activity.rollup import COUNT_COLUMNS, KEYS
from perilbook.sources.scratch import materialize

# A day is a spike if its activity is at least SPIKE_MIN_ACTIVITY and exceeds the total of the
# previous 30 days divided by SPIKE_RATIO.
SPIKE_MIN_ACTIVITY = 5
SPIKE_RATIO = 10


def get_top_states(rollup: DataFrame, measure: str, limit: int = 10) -> DataFrame:
    """Return the states with the highest total of a measure, breaking ties by state abbreviation."""
    totals = load_dataset("state_activity").by(
        rollup, ["state_abbr", "state_name"], [measure]
    )
    sort_order = [desc(measure), "state_abbr"]
    top_states = totals.orderBy(*sort_order).limit(limit)
    return top_states.withColumn(
        "position", row_number().over(Window.orderBy(*sort_order))
    )


def compute_rolling_activity(rollup: DataFrame, states: DataFrame) -> DataFrame:
    """Compute rolling totals and a spike flag for every state and date in the rollup's date range."""
    activity = col("activity")
    daily_totals = materialize(
        rollup.select(
            *KEYS,
            sum(map(col, COUNT_COLUMNS)).alias("activity"),
            "storm_damage_total_usd",
        )
    )
    date_spine = daily_totals.agg(
        sequence(F.min("activity_date"), F.max("activity_date"))
    ).scalar()
    series = (
        states.select("state_abbr", explode(date_spine).alias("activity_date"))
        .join(daily_totals, list(KEYS), "left")
        .fillna(0, ["activity", "storm_damage_total_usd"])
    )

    def rolling_sum(name: str, days: int) -> Column:
        state_window = Window.partitionBy("state_abbr").orderBy("activity_date")
        return F.sum(name).over(state_window.rowsBetween(1 - days, 0))

    prior_30d_total = rolling_sum("activity", 31) - activity
    return series.select(
        *KEYS,
        activity,
        rolling_sum("activity", 7).alias("activity_7d"),
        rolling_sum("activity", 30).alias("activity_30d"),
        rolling_sum("storm_damage_total_usd", 30).alias("storm_damage_30d_usd"),
        (
            (activity >= SPIKE_MIN_ACTIVITY)
            & (activity * SPIKE_RATIO > prior_30d_total)
        ).alias("is_spike"),
    )


def find_activity_streaks(rollup: DataFrame) -> DataFrame:
    """Find each state's streaks of consecutive active days, and count their multi-hazard days."""
    day = col("activity_date")
    # Gaps and islands: the date minus its row number within the state is constant across a streak.
    streak_id = unix_date(day) - row_number().over(
        Window.partitionBy("state_abbr").orderBy(day)
    )
    hazard_type_count = sum((col(name) > 0).cast("int") for name in COUNT_COLUMNS)
    streaks = (
        rollup.withColumn("run", streak_id)
        .groupBy("state_abbr", "run")
        .agg(
            F.min(day).alias("start_date"),
            F.max(day).alias("end_date"),
            count("*").cast("int").alias("days"),
            *sum_columns(*COUNT_COLUMNS, "storm_damage_total_usd"),
            count_if(hazard_type_count >= 2).cast("int").alias("multi_hazard_days"),
        )
    )
    return streaks.drop("run")


def rank_states_by_month(rollup: DataFrame) -> DataFrame:
    """Rank states within each month by earthquake count, severe alert count and storm severity."""
    month = col("month")
    monthly_totals = rollup.groupBy(
        "state_abbr", first_of_month(col("activity_date")).alias("month")
    ).agg(
        *sum_columns(
            "earthquake_count", "severe_alert_count", "storm_severity_score_sum"
        )
    )
    rank_measures = {
        "earthquake_rank": col("earthquake_count"),
        "alert_rank": col("severe_alert_count"),
        "storm_rank": round_score(col("storm_severity_score_sum")),
    }
    month_window = Window.partitionBy(month)
    state_window = Window.partitionBy("state_abbr").orderBy(month)
    ranked = monthly_totals.withColumns(
        {
            name: rank().over(month_window.orderBy(measure.desc()))
            for name, measure in rank_measures.items()
        }
    )
    has_previous_month = lag(month).over(state_window) == add_months(month, -1)
    return ranked.withColumn(
        "previous_storm_rank",
        when(has_previous_month, lag("storm_rank").over(state_window)),
    )
