"""Storm job: load extracts into the event and quarantine tables, then update the cleaned table.

Run on demand after new extracts arrive. Each CSV file is parsed once, into the lines table. The event
table and the cleaned table track their progress in their table metadata (``notes``).
"""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    current_timestamp,
    lit,
    struct,
)

from perilbook.functions.columns import sum_columns
from perilbook.functions.times import from_storm_text, utc_date
from perilbook.operators.keyed import union_by_name
from perilbook.operators.rules import ERROR, Rule, fails_any, filter_flagged_rows
from perilbook.plans.storms.cleaning import (
    prepare_valid_lines,
    clean_storms,
    add_unreadable_value_rule,
)
from perilbook.session import tuned_for_sorting
from perilbook.sources.extracts import get_last_staged_load, read_extracts
from perilbook.sources.folders import Folder
from perilbook.sources.published import list_published_files, read_published_extracts
from perilbook.sources.tables import NO_LOAD, PARTITION
from perilbook.warehouse import Warehouse

_STAGED_LOADS_PREFIX = "staged loads up to "

# Row counts of the lines table, keyed by load number. May not cover every load.
LineCounts = Mapping[int, int]


class JobRun(NamedTuple):
    """A job run, covering the lines table through load ``up_to``."""

    number: int
    up_to: int


def run_storm_job(
    warehouse: Warehouse,
    rules: Sequence[Rule],
    as_of: datetime | None = None,
    century_split: int | None = None,
    published: str | None = None,
) -> None:
    """Load the staged extracts and any in the ``published`` folder, then update the cleaned table.

    An interrupted run is first completed with its original input. If more lines have arrived since,
    another run follows, so each run's flagged lines are quarantined exactly once.
    """
    counts = ingest_extracts(warehouse, published)
    while True:
        run = begin_run(warehouse)
        load_lines(warehouse, rules, run, counts)
        update_cleaned(warehouse, as_of, century_split, run.number)
        if run.up_to == warehouse.storm_lines().last_load():
            return


def ingest_extracts(warehouse: Warehouse, published: str | None = None) -> LineCounts:
    """Append unprocessed files to the lines table and return the row count of each new load."""
    spark = warehouse.spark
    table = warehouse.storm_lines()
    counts = {}

    def append_load(lines: DataFrame, origin: str) -> None:
        load_number = table.last_load() + 1
        observation = Observation()
        table.append(
            lines.observe(observation, F.count("*").alias("lines")), load_number, origin
        )
        counts[load_number] = observation.get["lines"]

    origins = map(table.origin, reversed(table.loads()))
    last_ingested = next(
        (
            int(origin.removeprefix(_STAGED_LOADS_PREFIX))
            for origin in origins
            if origin.startswith(_STAGED_LOADS_PREFIX)
        ),
        0,
    )
    last_staged = get_last_staged_load(warehouse.staging())
    if last_staged < last_ingested:
        raise ValueError(
            f"{warehouse.staging().path} has lost load {last_ingested}, and would reuse its number"
        )
    if not (
        new_lines := read_extracts(warehouse.staging(), last_ingested, last_staged)
    ).isEmpty():
        append_load(new_lines, f"{_STAGED_LOADS_PREFIX}{last_staged}")
    if published and (
        files := list_published_files(Folder(spark, published), known=table.read())
    ):
        append_load(read_published_extracts(spark, files), f"published in {published}")
    return counts


def begin_run(warehouse: Warehouse) -> JobRun:
    """Start or resume the run after the last completed one, as recorded in the cleaned table's metadata."""
    run_number = warehouse.storms().notes().get("run", 0) + 1
    checkpoint_dir = Folder(warehouse.spark, warehouse.checkpoint("storms"))
    filename = f"run-{run_number:010d}"
    if not checkpoint_dir.holds(filename):
        checkpoint_dir.write_text(filename, str(warehouse.storm_lines().last_load()))
    return JobRun(run_number, int(checkpoint_dir.read_text(filename)))


def load_lines(
    warehouse: Warehouse,
    rules: Sequence[Rule],
    run: JobRun,
    counts: LineCounts | None = None,
) -> None:
    """Upsert the run's new valid lines and quarantine all flagged lines it covers, old or new."""
    merge_new_lines(warehouse, rules, run.up_to, counts)
    quarantine_lines(
        warehouse, warehouse.storm_lines().read(up_to=run.up_to), rules, run.number
    )


def merge_new_lines(
    warehouse: Warehouse,
    rules: Sequence[Rule],
    up_to: int,
    counts: LineCounts | None = None,
) -> None:
    """Merge new loads into the event table, reprocessing earlier loads if the rules have changed."""
    prev_metadata = warehouse.storm_events().notes()
    metadata = {
        "lines": up_to,
        "rules": hashlib.sha256(repr(list(rules)).encode()).hexdigest(),
    }
    if prev_metadata != metadata:
        after = (
            prev_metadata["lines"]
            if prev_metadata.get("rules") == metadata["rules"]
            else NO_LOAD
        )
        load_counts = [
            (counts or {}).get(load_number)
            for load_number in range(after + 1, up_to + 1)
        ]
        count = None if None in load_counts else sum(load_counts)
        merge_lines(
            warehouse,
            warehouse.storm_lines().read(after, up_to),
            rules,
            metadata,
            count,
        )


def merge_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    rules: Sequence[Rule],
    notes: Mapping | None = None,
    count: int | None = None,
) -> None:
    """Upsert the valid lines into the event table. A line never replaces a newer one.

    Tasks are sized by the number of lines. Pass ``count`` to avoid an extra scan.
    """
    with tuned_for_sorting(warehouse.spark, lines.count() if count is None else count):
        warehouse.storm_events().upsert(prepare_valid_lines(lines, rules), notes)


def quarantine_lines(
    warehouse: Warehouse, lines: DataFrame, rules: Sequence[Rule], run: int
) -> None:
    """Append the flagged lines to the quarantine table. Idempotent for a given run."""
    warehouse.storm_quarantine().append(
        filter_flagged_rows(lines, add_unreadable_value_rule(rules, lines)), run
    )


def rebuild_cleaned(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    century_split: int | None = None,
) -> None:
    """Rebuild the cleaned table from all events, except those starting after ``as_of`` (default: now)."""
    table = warehouse.storms()
    storms = _build_cleaned(
        warehouse.storm_events().read(), as_of or datetime.now(UTC), century_split
    )
    table.replace(storms, {"run": table.notes().get("run", 0)})


def update_cleaned(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    century_split: int | None = None,
    run: int | None = None,
) -> None:
    """Incrementally update the cleaned table to match a full rebuild, overwriting only affected years.

    A year is affected if it appears in a changed event partition, before or after the change, or lies
    between the previous and current ``as_of``. The table metadata records each event partition's years,
    so the remaining partitions can be pruned.
    """
    events = warehouse.storm_events()
    table = warehouse.storms()
    as_of = (as_of or datetime.now(UTC)).astimezone(UTC)
    prev_metadata = table.notes()
    metadata = {
        "run": run or prev_metadata.get("run", 0),
        "events": events.current().number,
    }
    metadata |= {"as_of": as_of.isoformat(), "century_split": century_split}
    if metadata.items() <= prev_metadata.items():
        return

    pairs_agg = _collect_partition_years(century_split).alias("pairs")
    if "years" not in prev_metadata or prev_metadata["century_split"] != century_split:
        # No reusable state: rebuild from all events and collect each partition's years during the write.
        observation = Observation()
        storms = _build_cleaned(
            events.read().observe(observation, pairs_agg), as_of, century_split
        )
        table.replace(
            storms,
            lambda: metadata | {"years": _years_by_partition(observation.get["pairs"])},
        )
        return

    old_years = prev_metadata["years"]
    changed_partitions = events.partitions_changed(
        events.version(prev_metadata["events"])
    )
    new_years = {
        key: years
        for key, years in old_years.items()
        if int(key) not in changed_partitions
    }
    new_years |= _years_by_partition(
        events.read(partitions=changed_partitions).agg(pairs_agg).first()["pairs"]
    )
    affected_years = {
        year
        for year_map in (old_years, new_years)
        for key in changed_partitions
        for year in year_map.get(str(key), ())
    }
    if prev_metadata["as_of"] != metadata["as_of"]:
        first_year, last_year = sorted(
            [datetime.fromisoformat(prev_metadata["as_of"]).year, as_of.year]
        )
        affected_years.update(range(first_year, last_year + 1))
    source_partitions = [
        int(key)
        for key, years in new_years.items()
        if affected_years.intersection(years)
    ]
    storms = _build_cleaned(
        events.read(partitions=source_partitions), as_of, century_split
    )
    table.replace_partitions(
        storms.filter(col("event_year").isin(affected_years)),
        affected_years,
        metadata | {"years": new_years},
    )


def _build_cleaned(
    events: DataFrame, as_of: datetime, century_split: int | None
) -> DataFrame:
    return clean_storms(events, as_of, century_split).withColumn(
        "_processed_at", current_timestamp()
    )


def _collect_partition_years(century_split: int | None) -> Column:
    year = F.year(utc_date(from_storm_text(col("begin_date_time"), century_split)))
    return collect_set(struct(PARTITION, year.alias("year")))


def _years_by_partition(
    pairs: Iterable[tuple[int, int | None]],
) -> dict[str, list[int]]:
    partition_years = {}
    for partition, year in pairs:
        partition_years.setdefault(str(partition), set()).add(year)
    return {
        partition: sorted(years - {None})
        for partition, years in partition_years.items()
    }


def get_line_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each line with its ``outcome``: rejected by the last run, stored as an event, or superseded."""
    quarantine = warehouse.storm_quarantine()
    join_keys = ["source_file", "line_id"]
    rejected = quarantine.read(after=quarantine.last_load() - 1).filter(
        "size(_errors) > 0"
    )
    lines = warehouse.storm_lines().read()
    for name, df in {
        "rejected": rejected,
        "stored": warehouse.storm_events().read(),
    }.items():
        lines = lines.join(
            df.select(*join_keys, lit(name).alias(name)), join_keys, "left"
        )
    outcome = coalesce("rejected", "stored", lit("superseded"))
    return lines.withColumn("outcome", outcome).drop("rejected", "stored")


def merge_by_publication(
    warehouse: Warehouse, lines: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Merge the lines one publication date at a time, oldest first, and report on each merge."""
    days = sorted(row[0] for row in lines.select("file_created").distinct().collect())
    snapshots = {}
    for day in days:
        merge_lines(warehouse, lines.filter(col("file_created") == day), rules)
        snapshots[day] = warehouse.storm_events().read()
    return _build_merge_report(
        lines, rules, before=dict(zip(days[1:], snapshots.values())), after=snapshots
    )


def _build_merge_report(
    lines: DataFrame,
    rules: Sequence[Rule],
    before: Mapping[date, DataFrame],
    after: Mapping[date, DataFrame],
) -> DataFrame:
    """Compare each publication's lines with the event table snapshots before and after its merge."""
    keys = ["file_created", "event_id"]

    def union_snapshots(snapshots: Mapping[date, DataFrame]) -> DataFrame:
        dated_snapshots = [
            df.withColumn("file_created", lit(day)) for day, df in snapshots.items()
        ]
        return union_by_name(
            df.select(*keys, "deaths_direct")
            for df in (lines.limit(0), *dated_snapshots)
        )

    line_counts = lines.groupBy(*keys).agg(
        F.count("*").alias("lines"),
        count_if(~fails_any(rules, lines.schema, ERROR)).alias("valid_lines"),
    )
    joined = line_counts.join(
        union_snapshots(before).selectExpr(*keys, "true AS stored"), keys, "left"
    )
    table_metrics = union_snapshots(after).selectExpr(
        "file_created", "1 AS table_rows", "deaths_direct AS table_deaths_direct"
    )
    was_stored = col("stored").isNotNull()
    is_valid = col("valid_lines") > 0
    return (
        union_by_name([joined, table_metrics])
        .groupBy("file_created")
        .agg(
            *sum_columns("lines", "valid_lines"),
            count_if(is_valid & ~was_stored).alias("inserted"),
            count_if(is_valid & was_stored).alias("replaced"),
            count_if(~is_valid & was_stored).alias("failed_corrections"),
            *sum_columns("table_rows", "table_deaths_direct"),
        )
    )
