"""Clean the yearly extracts into one typed row per storm event, with damage and severity values.

An *edition* is one publication of a year's extract. Each later edition is a full snapshot of the
year with corrections, so an event has a line in each.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, month, when, year

from perilbook.functions.columns import with_pushdown_barrier
from perilbook.functions.impact import damage_dollars, severity_score
from perilbook.functions.times import from_storm_text, utc_date
from perilbook.operators.keyed import latest_per_key
from perilbook.operators.rules import ERROR, Rule, valid_rows

EDITION_KEYS = ("file_year", "file_created")

# Sort columns that order an event's lines from oldest to newest.
LINE_ORDER = ("file_created", "line_id")

# The equivalent order for the output of ``prepare_valid_lines``, as stored in the event table.
STORED_ORDER = ("file_created", "_file_order", "line_id")

CASUALTY_COLUMNS = (
    "deaths_direct",
    "deaths_indirect",
    "injuries_direct",
    "injuries_indirect",
)


def get_current_events(lines: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the latest valid line per event. An invalid correction leaves the older line in place."""
    return latest_per_key(valid_rows(lines, rules), ["event_id"], LINE_ORDER)


def add_unreadable_value_rule(rules: Sequence[Rule], lines: DataFrame) -> list[Rule]:
    """Append an error-level rule for published lines with an ``unreadable`` value, if that column exists."""
    parse_rule = Rule("value_unreadable", ERROR, "is_in_list", "unreadable", allowed=[])
    return [*rules, parse_rule] if parse_rule.column in lines.columns else list(rules)


def prepare_valid_lines(lines: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the valid lines, ready to load into the event table.

    The publisher's line ids increase only within a file, so the file name takes precedence when sorting.
    """
    is_published = (
        col("line_no").isNotNull() if "line_no" in lines.columns else lit(False)
    )
    valid_lines = valid_rows(lines, add_unreadable_value_rule(rules, lines))
    return valid_lines.withColumn("_file_order", when(is_published, col("source_file")))


def _time_columns(century_pivot: int | None) -> dict[str, Column]:
    return {
        f"{prefix}_time": from_storm_text(col(f"{prefix}_date_time"), century_pivot)
        for prefix in ("begin", "end")
    }


def time_problem(begin_time: Column, end_time: Column, as_of: datetime) -> Column:
    """Return the reason an event's timestamps are invalid at ``as_of``, or null if they are valid."""
    return (
        when(begin_time.isNull(), "unreadable_begin")
        .when(begin_time > lit(as_of), "future_begin")
        .when(end_time < begin_time, "end_before_begin")
    )


def with_checked_times(
    events: DataFrame, as_of: datetime, century_pivot: int | None = None
) -> DataFrame:
    """Add the parsed ``begin_time`` and ``end_time``, and their ``time_problem``."""
    parsed = events.select("*", with_pushdown_barrier(**_time_columns(century_pivot)))
    return parsed.withColumn(
        "time_problem", time_problem(col("begin_time"), col("end_time"), as_of)
    )


def clean_storms(
    events: DataFrame,
    as_of: datetime,
    century_pivot: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Filter to events with valid timestamps, and add damage in dollars and a severity score.

    ``keep`` lists additional input columns to pass through.
    """
    valid_events = with_checked_times(events, as_of, century_pivot).filter(
        "time_problem IS NULL"
    )
    with_damage = valid_events.withColumns(
        {
            f"{name}_usd": damage_dollars(col(name))
            for name in ("damage_property", "damage_crops")
        }
    )
    damage = col("damage_property_usd") + col("damage_crops_usd")
    score = severity_score(col("deaths_direct"), col("injuries_direct"), damage)
    begin_date = utc_date(col("begin_time"))
    return with_damage.select(
        "event_id",
        col("state").alias("state_name"),
        "state_fips",
        "cz_fips",
        "event_type",
        "begin_time",
        "end_time",
        "magnitude",
        *CASUALTY_COLUMNS,
        col("damage_property").alias("damage_property_raw"),
        col("damage_crops").alias("damage_crops_raw"),
        "episode_narrative",
        "damage_property_usd",
        "damage_crops_usd",
        damage.alias("damage_total_usd"),
        score.alias("severity_score"),
        year(begin_date).alias("event_year"),
        month(begin_date).alias("event_month"),
        *keep,
    )


def get_temporal_rejects(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return the events that ``clean_storms`` rejects, with the rejection reason."""
    checked = with_checked_times(events, as_of).withColumnRenamed(
        "time_problem", "reason"
    )
    rejects = checked.filter("reason IS NOT NULL")
    return rejects.select(
        "event_id", "reason", "begin_date_time", "end_date_time", "source_file"
    )


def build_history_with_century(
    events: DataFrame, as_of: datetime, century_pivot: int = 50
) -> DataFrame:
    """Return cleaned storms including the 1900s; ``recovered`` flags those rejected without the pivot."""
    storms = clean_storms(
        events, as_of, century_pivot, keep=["begin_date_time", "end_date_time"]
    )
    return storms.select(
        "event_id",
        "state_name",
        "event_type",
        "begin_time",
        "end_time",
        "damage_total_usd",
        "severity_score",
        "event_year",
        time_problem(**_time_columns(None), as_of=as_of).isNotNull().alias("recovered"),
    )
