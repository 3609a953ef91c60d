"""Named queries that run a job on the input tables in a scratch warehouse and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from perilbook.config import apply_rule_overrides, load_rules
from perilbook.functions.columns import to_comma_separated
from perilbook.jobs import (
    daily_rollup,
    dashboards,
    feed_archive,
    full_run,
    storm_load,
    storm_repair,
)
from perilbook.operators.keyed import union_by_name, drop_metadata_columns
from perilbook.plans.activity.sketches import estimate_distinct_by_state_and_month
from perilbook.plans.costs.billing import HAZARD_WORKLOADS, WorkloadPatterns
from perilbook.plans.feeds.cleaning import ALERTS, EARTHQUAKES, FEEDS, Feed
from perilbook.plans.storms.quality import list_quarantined_lines
from perilbook.plans.views import Views, union_feeds
from perilbook.sources.extracts import read_extracts, stage_extracts, stage_state_list
from perilbook.sources.landing import land_snapshots
from perilbook.warehouse import Warehouse


def land_feed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds' payloads to the landing zone and return the outcome of each poll."""
    return land_snapshots(
        union_feeds(Views(spark, data_dir).polls), Warehouse.scratch(spark).landing()
    )


def storm_extract_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all storm lines as gzip CSV and read them back into typed columns, as the load job does."""
    staging = Warehouse.scratch(spark).staging()
    stage_extracts(Views(spark, data_dir).storm_lines(), staging)
    return read_extracts(staging)


def storm_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all extracts as CSV, load them, and return the event table."""
    warehouse = Warehouse.scratch(spark)
    stage_extracts(Views(spark, data_dir).storm_lines(), warehouse.staging())
    storm_load.ingest_extracts(warehouse)
    storm_load.load_lines(warehouse, load_rules(), storm_load.begin_run(warehouse))
    events = drop_metadata_columns(warehouse.storm_events().read())
    return events.select("event_id", *events.drop("event_id").columns)


def storm_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line quarantined by a single load, with its errors and warnings."""
    warehouse = Warehouse.scratch(spark)
    storm_load.quarantine_lines(
        warehouse, Views(spark, data_dir).storm_lines(), load_rules(), run=1
    )
    return list_quarantined_lines(warehouse.storm_quarantine().read())


def storm_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inserts, updates and failed corrections from merging each publication."""
    lines = Views(spark, data_dir).storm_lines()
    return storm_load.merge_by_publication(
        Warehouse.scratch(spark), lines, load_rules()
    )


def storm_silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cleaned storm table from a stored event table and return it."""
    views = Views(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    storm_load.merge_lines(warehouse, views.storm_lines(), load_rules())
    storm_load.rebuild_cleaned(warehouse, views.as_of)
    return drop_metadata_columns(warehouse.storms().read())


def storm_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine replay outcomes after downgrading an invalid state number to a warning."""
    lines = Views(spark, data_dir).storm_lines()
    warehouse = Warehouse.scratch(spark)
    rules = load_rules()
    storm_load.merge_lines(warehouse, lines, rules)
    storm_load.quarantine_lines(warehouse, lines, rules, run=1)
    events_before = warehouse.storm_events().read()
    storm_repair.replay_quarantine(warehouse, apply_rule_overrides(rules))
    return storm_repair.get_replay_outcomes(warehouse, events_before)


def storm_withdrawal_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge withdrawn events and return the removed and remaining totals by year and state."""
    views = Views(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    storm_load.merge_lines(warehouse, views.storm_lines(), load_rules())
    storm_load.update_cleaned(warehouse, views.as_of)
    storms_before = warehouse.storms().read()
    storm_repair.purge_withdrawn(warehouse, views.storm_lines(), views.as_of)
    return storm_repair.summarize_purge(storms_before, warehouse.storms().read())


def state_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the state dimension from a CSV file into both layers and return it."""
    warehouse = Warehouse.scratch(spark)
    daily_rollup.load_states(
        warehouse, stage_state_list(Views(spark, data_dir).table("state_codes"))
    )
    return warehouse.states().read()


def hazard_activity_by_state_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rollup of earthquakes, alerts and storms for each state and day with activity."""
    views = Views(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    daily_rollup.run_daily_job(
        warehouse, stage_state_list(views.table("state_codes")), views.cleaned()
    )
    return drop_metadata_columns(warehouse.rollup().read())


def approx_distinct_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct quakes and alerts from stored sketches, by state and month and in total."""
    views = Views(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    observations = {feed.source: views.sightings(feed) for feed in FEEDS}
    daily_rollup.store_id_sketches(warehouse, observations, views.states())
    return estimate_distinct_by_state_and_month(warehouse.id_sketches().read())


def cost_dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cost dashboard for the project budget and for a 100 USD production budget."""
    billing = Views(spark, data_dir).billing()
    production = WorkloadPatterns(
        f"({HAZARD_WORKLOADS.jobs})_prod", f"({HAZARD_WORKLOADS.flows})_prod"
    )
    budgets = {
        "project": dashboards.cost(billing),
        "prod": dashboards.cost(billing, production, cap_usd=100),
    }
    return union_by_name(
        panels.select(lit(name).alias("budget"), "*")
        for name, panels in budgets.items()
    )


def full_run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every job and count each source's records in every layer."""
    views = Views(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    full_run.run_full_pipeline(warehouse, views)
    return full_run.reconcile_row_counts(warehouse, views)
