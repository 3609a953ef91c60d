"""Profiling, drift detection and change history across editions of the storm extracts.

Lines are first reduced to one row per edition and event, or edition and value, so the size of each
window partition is bounded by the number of editions.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    length,
    lit,
    row_number,
    sha2,
    stack,
    struct,
    try_divide,
    unhex,
    when,
)

from perilbook.functions.columns import to_comma_separated, true_condition_names, total
from perilbook.operators.keyed import materialize_lookup, latest_per_key
from perilbook.operators.rules import Rule, valid_rows
from perilbook.plans.storms.cleaning import CASUALTY_COLUMNS, EDITION_KEYS, clean_storms
from perilbook.sources.scratch import materialize

PROFILED_COLUMNS = (
    "event_id",
    "state",
    "state_fips",
    "cz_fips",
    "event_type",
    "begin_date_time",
    "end_date_time",
    "magnitude",
    *CASUALTY_COLUMNS,
    "damage_property",
    "damage_crops",
    "episode_narrative",
)

# Low-cardinality columns whose distribution should be stable across editions.
CATEGORY_COLUMNS = ("state", "event_type", "cz_type")

# A change in any of these columns creates a new version of an event.
VERSIONED_COLUMNS = (
    "state",
    "event_type",
    "begin_date_time",
    "deaths_direct",
    "injuries_direct",
    "damage_property",
    "damage_crops",
)

_NARRATIVES = ("episode_narrative", "event_narrative")


def profile_editions(
    lines: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Profile each column per edition: null count, distinct count, and min/max value or string length."""
    dtypes = dict(lines.dtypes)
    column = col("column_name")
    value = col("value")
    is_string = column.isin([name for name in columns if dtypes[name] == "string"])
    measure = when(is_string, length(value)).when(
        column != "event_id", value.try_cast("double")
    )
    value_counts = _value_counts(lines, columns)
    return value_counts.groupBy(*EDITION_KEYS, "column_name").agg(
        F.sum("count").alias("lines"),
        total(when(value.isNull(), col("count"))).alias("missing"),
        F.count(value).alias("distinct_values"),
        F.min(measure).alias("min_value"),
        F.max(measure).alias("max_value"),
    )


def drift(lines: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Measure distribution drift per edition and column, relative to all other editions.

    ``drift`` is the total variation distance: the fraction of the edition's lines that would have to change
    for the distributions to match. ``novel_lines`` counts lines whose value appears in no other edition.
    """
    frequency = col("count")
    keys = [*EDITION_KEYS, "column_name"]

    def sum_others(count: Column, *partition_keys: str) -> Column:
        return F.sum(count).over(Window.partitionBy(*partition_keys)) - count

    value_counts = materialize(_value_counts(lines, columns))
    edition_totals = value_counts.groupBy(*keys).agg(
        F.sum(frequency).alias("own_lines"),
        sum_others(F.sum(frequency), "column_name").alias("other_lines"),
    )
    share_diff = frequency / col("own_lines") - try_divide("others", "other_lines")
    return (
        value_counts.withColumn("others", sum_others(frequency, "column_name", "value"))
        .join(edition_totals, keys)
        .groupBy(*keys)
        .agg(
            F.sum(frequency).alias("lines"),
            total(when(col("others") == 0, frequency)).alias("novel_lines"),
            F.sum(when(share_diff < 0, 0.0).otherwise(share_diff)).alias("drift"),
        )
    )


def diff_editions(lines: DataFrame) -> DataFrame:
    """Return the events each edition adds, withdraws or changes relative to that year's previous edition."""
    columns = [
        n
        for n in lines.columns
        if n not in ("line_id", "source_file", "event_id", *EDITION_KEYS)
    ]
    # Narratives are most of the data and are only compared for equality, so hash them to reduce shuffle size.
    digests = {name: unhex(sha2(name, 256)) for name in _NARRATIVES}
    events = latest_per_key(
        lines.filter("event_id IS NOT NULL").withColumns(digests),
        [*EDITION_KEYS, "event_id"],
        ["line_id"],
    )

    created = col("file_created")
    row = struct("file_created", *columns)
    year_window = Window.partitionBy("file_year").orderBy(created)
    event_window = Window.partitionBy("file_year", "event_id").orderBy(created)
    editions = (
        lines.select(*EDITION_KEYS)
        .distinct()
        .withColumns(
            {
                "edition_before": lag(created).over(year_window),
                "edition_after": lead(created).over(year_window),
            }
        )
    )
    joined = events.withColumns(
        {
            "before": lag(row).over(event_window),
            "seen_next": lead(created).over(event_window),
        }
    ).join(materialize_lookup(editions), list(EDITION_KEYS))

    prev_row = col("before")
    prev_edition = col("edition_before")
    next_edition = col("edition_after")
    in_prev_edition = prev_row["file_created"].eqNullSafe(prev_edition)
    changed_columns = true_condition_names(
        {name: ~prev_row[name].eqNullSafe(col(name)) for name in columns}
    )
    with_changes = joined.withColumn(
        "changed", when(in_prev_edition, to_comma_separated(changed_columns))
    )
    upsert_label = when(~in_prev_edition, "added").when(
        col("changed").isNotNull(), "changed"
    )
    delete_label = when(~col("seen_next").eqNullSafe(next_edition), "withdrawn")
    change_records = stack(
        lit(2),
        *(created, prev_edition, upsert_label, col("changed")),
        *(next_edition, created, delete_label, lit(None)),
    ).alias("created", "previous_created", "change", "changed_columns")
    return (
        with_changes.select("file_year", "event_id", change_records)
        .dropna(subset=["previous_created", "change"])
        .withColumnRenamed("created", "file_created")
        .select(
            *EDITION_KEYS, "event_id", "previous_created", "change", "changed_columns"
        )
    )


def build_revision_history(
    lines: DataFrame, rules: Sequence[Rule], columns: Sequence[str] = VERSIONED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history of the event table: one row per event version, with its validity dates."""
    loaded_lines = _get_loaded_lines(lines, rules)
    event_window = Window.partitionBy("event_id").orderBy("file_created")
    values = struct(*columns)
    flagged = loaded_lines.withColumn(
        "repeats", values.eqNullSafe(lag(values).over(event_window))
    )
    return flagged.filter("NOT repeats").select(
        "event_id",
        row_number().over(event_window).alias("version"),
        col("file_created").alias("valid_from"),
        lead("file_created").over(event_window).alias("valid_to"),
        *columns,
    )


def compute_loss_development(
    lines: DataFrame, rules: Sequence[Rule], as_of: datetime
) -> DataFrame:
    """Compute each year's event, death and damage totals as of every publication that affected it.

    ``damage_factor`` is the ratio to the previous publication's damage, which indicates how reliable a
    recent year's figures are. A line's amounts are added when it is loaded and subtracted when it is
    superseded, so a single pass produces all point-in-time totals.
    """
    superseded = lead("file_created").over(
        Window.partitionBy("event_id").orderBy("file_created")
    )
    loaded_lines = _get_loaded_lines(lines, rules).withColumn("superseded", superseded)
    deltas = clean_storms(
        loaded_lines, as_of, keep=["file_created", "superseded"]
    ).selectExpr(
        "event_year",
        "deaths_direct",
        # Use decimals so that subtracting a superseded amount cancels it exactly.
        "try_cast(damage_total_usd AS decimal(28, 6)) AS damage",
        "stack(2, file_created, 1, superseded, -1) AS (file_created, sign)",
    )
    sign = col("sign")
    year_window = Window.partitionBy("event_year").orderBy("file_created")
    amounts = {
        "events": 1,
        "deaths_direct": col("deaths_direct"),
        "damage": col("damage"),
    }
    running_totals = (
        deltas.dropna(subset="file_created")
        .groupBy("event_year", "file_created")
        .agg(
            *(
                F.sum(total(sign * amount)).over(year_window).alias(name)
                for name, amount in amounts.items()
            )
        )
    )
    damage = col("damage").cast("double")
    growth = try_divide(damage, lag(damage).over(year_window))
    return running_totals.withColumns(
        {"damage_total_usd": damage, "damage_factor": growth}
    ).drop("damage")


def _value_counts(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each ``value``, cast to string, per edition and ``column_name``."""
    as_strings = lines.select(
        *EDITION_KEYS, *(col(name).cast("string") for name in columns)
    )
    unpivoted = as_strings.unpivot(list(EDITION_KEYS), None, "column_name", "value")
    return unpivoted.groupBy(*EDITION_KEYS, "column_name", "value").count()


def _get_loaded_lines(lines: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the latest valid line per event and publication date, as loaded into the event table."""
    return latest_per_key(
        valid_rows(lines, rules), ["event_id", "file_created"], ["line_id"]
    )
