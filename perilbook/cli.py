"""Run the hazard jobs, reports and named queries."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from perilbook.config import apply_rule_overrides, load_rules
from perilbook.jobs.catalog import publish_tables
from perilbook.jobs.daily_rollup import run_daily_job
from perilbook.jobs.dashboards import REPORTS, cost
from perilbook.jobs.feed_archive import (
    archive_snapshots,
    removable_files,
    restore_feeds,
)
from perilbook.jobs.feed_ingest import ingest_feeds
from perilbook.jobs.full_run import reconcile_row_counts, run_full_pipeline
from perilbook.jobs.live import update_live_tables
from perilbook.jobs.storm_load import run_storm_job, update_cleaned
from perilbook.jobs.storm_repair import purge_withdrawn, replay_quarantine
from perilbook.operators.rules import Rule
from perilbook.plans.activity.rollup import deduplicate_sources
from perilbook.plans.costs.billing import HAZARD_WORKLOADS, WorkloadPatterns
from perilbook.plans.costs.budget import BUDGET_CAP_USD
from perilbook.plans.feeds.cleaning import FEEDS
from perilbook.plans.views import Views, union_feeds
from perilbook.registry import get_named_queries
from perilbook.session import build_session
from perilbook.sources.extracts import stage_extracts
from perilbook.sources.tables import VersionedTable
from perilbook.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("perilbook").setLevel(logging.INFO)
    options.command(options)


def _list_queries(options: Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _run_query(options: Namespace) -> None:
    """Run a named query on the input tables."""
    _write_or_show(
        get_named_queries()[options.name](build_session(options.master), options.data),
        options,
    )


def _run_pipeline(options: Namespace) -> None:
    """Run the full pipeline on the input tables and reconcile row counts across layers."""
    warehouse = _build_warehouse(options)
    inputs = Views(warehouse.spark, options.data, options.as_of)
    run_full_pipeline(warehouse, inputs)
    reconcile_row_counts(warehouse, inputs).show()


def _ingest_feeds(options: Namespace) -> None:
    """Ingest new feed snapshots into the raw, cleaned and quarantine tables."""
    warehouse = _build_warehouse(options)
    polls = Views(warehouse.spark, options.data).polls if options.data else None
    ingest_feeds(warehouse, polls, keep_rejects=True)


def _archive_feeds(options: Namespace) -> None:
    """Archive snapshots from completed days and list the landing files that are safe to delete."""
    warehouse = _build_warehouse(options)
    for feed in FEEDS:
        archive_snapshots(warehouse, feed)
    _write_or_show(union_feeds(partial(removable_files, warehouse)), options)


def _restore_feeds(options: Namespace) -> None:
    """Build the feed tables of a new environment from the archived and landed snapshots."""
    warehouse = _build_warehouse(options)
    restore_feeds(warehouse, Warehouse(warehouse.spark, options.into))


def _load_storms(options: Namespace) -> None:
    """Load the storm extracts and update the cleaned storm table."""
    warehouse = _build_warehouse(options)
    if options.data:
        stage_extracts(
            Views(warehouse.spark, options.data).storm_lines(), warehouse.staging()
        )
    run_storm_job(
        warehouse,
        _resolve_rules(options),
        options.as_of,
        options.century_split,
        options.published,
    )


def _replay_quarantine(options: Namespace) -> None:
    """Reprocess quarantined storm records that now pass the quality rules."""
    warehouse = _build_warehouse(options)
    replay_quarantine(warehouse, _resolve_rules(options))
    update_cleaned(warehouse, options.as_of, options.century_split)


def _purge_withdrawn(options: Namespace) -> None:
    """Delete storm events that the publisher has withdrawn."""
    warehouse = _build_warehouse(options)
    purge_withdrawn(
        warehouse, warehouse.storm_lines().read(), options.as_of, options.century_split
    )


def _refresh_rollup(options: Namespace) -> None:
    """Load the state dimension and refresh the daily rollup."""
    warehouse = _build_warehouse(options)
    cleaned_sources = (
        deduplicate_sources(warehouse.cleaned()) if options.count_once else None
    )
    run_daily_job(warehouse, options.states, cleaned_sources, options.full)


def _update_live_tables(options: Namespace) -> None:
    """Update the live tables and notices from new sightings."""
    update_live_tables(_build_warehouse(options))


def _run_report(options: Namespace) -> None:
    """Compute a dashboard's metrics."""
    _write_or_show(REPORTS[options.name](_build_warehouse(options)), options)


def _run_cost_report(options: Namespace) -> None:
    billing = Views(build_session(options.master), options.data).billing()
    _write_or_show(
        cost(billing, WorkloadPatterns(options.jobs, options.flows), options.cap),
        options,
    )


def _publish_tables(options: Namespace) -> None:
    """Register the stored tables in the SQL catalog."""
    for name in publish_tables(_build_warehouse(options), options.prefix):
        print(name)


def _list_superseded(options: Namespace) -> None:
    """List the folders referenced only by older table versions."""
    warehouse = _build_warehouse(options)
    for layer in map(warehouse.folder, ("bronze", "silver", "gold", "live", "audit")):
        for name in layer.names():
            for path in VersionedTable(layer / name).superseded_folders():
                print(path)


def _build_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(
        build_session(options.master),
        options.warehouse,
        options.landing,
        options.staging,
    )


def _resolve_rules(options: Namespace) -> list[Rule]:
    rules = load_rules(options.rules)
    return (
        apply_rule_overrides(rules, options.rule_changes)
        if options.rule_changes
        else rules
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="perilbook", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    inputs, warehouse, output, as_of, rules, century = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    inputs.add_argument("--data", required=True, help="folder of the input tables")
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the environment"
    )
    warehouse.add_argument(
        "--landing", help="folder of the feed snapshots, if not under the root"
    )
    warehouse.add_argument(
        "--staging", help="folder of the staged extracts, if not under the root"
    )
    output.add_argument(
        "--output", help="new folder for the whole result; otherwise a preview is shown"
    )
    as_of.add_argument(
        "--as-of",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="the present; default: now",
    )
    rules.add_argument("--rules", help="TOML, JSON or YAML file of quality rules")
    rules.add_argument(
        "--rule-changes",
        help="file of settings that override those of the rules it names",
    )
    century.add_argument(
        "--century-split",
        type=int,
        help="read this two-digit year and later ones as 19xx",
    )

    add_command("list", _list_queries)
    add_command("query", _run_query, inputs, output).add_argument(
        "name", choices=get_named_queries(), metavar="NAME"
    )
    add_command("run", _run_pipeline, inputs, warehouse, as_of)
    add_command("ingest", _ingest_feeds, warehouse).add_argument(
        "--data", help="input tables whose polls to land first"
    )
    add_command("archive", _archive_feeds, warehouse, output)
    add_command("restore", _restore_feeds, warehouse).add_argument(
        "--into", required=True, help="root of the new tables"
    )

    storms_parser = add_command(
        "storms", _load_storms, warehouse, as_of, rules, century
    )
    storms_parser.add_argument(
        "--data", help="input tables whose storm lines to stage first"
    )
    storms_parser.add_argument(
        "--published", help="folder of the publisher's own files, to load as well"
    )
    add_command("replay", _replay_quarantine, warehouse, as_of, rules, century)
    add_command("purge", _purge_withdrawn, warehouse, as_of, century)

    rollup_parser = add_command("rollup", _refresh_rollup, warehouse)
    rollup_parser.add_argument("--states", required=True, help="CSV file of the states")
    rollup_parser.add_argument(
        "--full", action="store_true", help="rebuild instead of updating"
    )
    rollup_parser.add_argument(
        "--count-once",
        action="store_true",
        help="rebuild from the newest sightings only",
    )

    add_command("live", _update_live_tables, warehouse)
    report_subparsers = add_command("report", _run_report).add_subparsers(
        required=True, dest="name"
    )
    for name, report in REPORTS.items():
        report_subparsers.add_parser(
            name, parents=[warehouse, output], help=report.__doc__
        )
    cost_parser = report_subparsers.add_parser(
        "cost", parents=[inputs, output], help=cost.__doc__
    )
    cost_parser.add_argument(
        "--jobs",
        default=HAZARD_WORKLOADS.jobs,
        help="pattern of the job names to cover",
    )
    cost_parser.add_argument(
        "--flows", default=HAZARD_WORKLOADS.flows, help="pattern of the flow names"
    )
    cost_parser.add_argument(
        "--cap", type=float, default=BUDGET_CAP_USD, help="the budget in dollars"
    )
    cost_parser.set_defaults(command=_run_cost_report)

    add_command("publish", _publish_tables, warehouse).add_argument(
        "--prefix", default="", help="start of schema names"
    )
    add_command("superseded", _list_superseded, warehouse)
    return parser
