"""Dashboard metrics: activity and data quality from the warehouse, and cost from the billing tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from perilbook.plans.activity import reports
from perilbook.plans.costs.billing import (
    HAZARD_WORKLOADS,
    BillingTables,
    WorkloadPatterns,
    build_cost_facts,
)
from perilbook.plans.costs.budget import BUDGET_CAP_USD, build_dashboard_panels
from perilbook.plans.storms import quality
from perilbook.warehouse import Warehouse


def top_storm_states(warehouse: Warehouse) -> DataFrame:
    """Return the ten states with the most storm events."""
    return reports.get_top_states(warehouse.rollup().read(), "storm_event_count")


def top_earthquake_states(warehouse: Warehouse) -> DataFrame:
    """Return the ten states with the most earthquake sightings."""
    return reports.get_top_states(warehouse.rollup().read(), "earthquake_count")


def quarantine_rate(warehouse: Warehouse) -> DataFrame:
    """Compute the quarantine rate over all stored storm records. Each run appends its flagged records again."""
    return quality.quarantine_rate(
        warehouse.storm_events().read(), warehouse.storm_quarantine().read()
    )


def last_run_quarantine_rate(warehouse: Warehouse) -> DataFrame:
    """Compute the quarantine rate from the last run's flagged records, so reruns do not inflate it."""
    quarantine = warehouse.storm_quarantine()
    flagged_df = quarantine.read(after=quarantine.last_load() - 1)
    return quality.quarantine_rate(warehouse.storm_events().read(), flagged_df)


def flags_by_check(warehouse: Warehouse) -> DataFrame:
    """Count the quarantined records flagged by each check."""
    return quality.flags_by_check(warehouse.storm_quarantine().read())


def cost(
    billing: BillingTables,
    workloads: WorkloadPatterns = HAZARD_WORKLOADS,
    cap_usd: float = BUDGET_CAP_USD,
) -> DataFrame:
    """Report workload cost and budget utilization: overall, by resource and by day."""
    return build_dashboard_panels(
        build_cost_facts(billing, ["usage_date"], workloads), cap_usd
    )


# Reports that read from warehouse tables.
REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "top_storm_states": top_storm_states,
    "top_earthquake_states": top_earthquake_states,
    "quarantine_rate": quarantine_rate,
    "last_run_quarantine_rate": last_run_quarantine_rate,
    "flags_by_check": flags_by_check,
}
