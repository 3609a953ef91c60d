"""Attribution of metered usage to jobs and flows.

There are two views. The *budget* view covers the hazard workloads and joins without deduplicating,
so duplicate records, name versions and overlapping prices all inflate the cost. The *chargeback*
view covers the whole account and counts every record once, at one price.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from perilbook.functions.columns import total, sum_columns
from perilbook.functions.times import HOUR, first_of_month, time_slot_index
from perilbook.operators.keyed import (
    broadcast_if_small,
    is_auto_broadcastable,
    left_join_salting_nulls,
)
from perilbook.operators.ordered import as_of_join
from perilbook.plans.costs.prices import (
    get_price_periods,
    build_price_timeline,
    spend_aggregates,
    with_cost,
)
from perilbook.sources.scratch import materialize

_SPEND_COLUMNS = ("records", "uncosted_records", "cost_usd")


@dataclass(frozen=True)
class BillingTables:
    """The account's metered usage, job and flow version history, and price list."""

    usage: DataFrame
    job_names: DataFrame
    flow_names: DataFrame
    prices: DataFrame


@dataclass(frozen=True)
class WorkloadPatterns:
    """Regexes searched for in job and flow names to select the workloads that a budget covers."""

    jobs: str
    flows: str


# The names under which the hazard jobs and flows are deployed.
HAZARD_WORKLOADS = WorkloadPatterns(
    jobs="hazard_ingestion_job|storm_events_etl|gold_etl",
    flows="dlt_earthquakes_pipeline|dlt_alerts_pipeline|dlt_gold_pipeline",
)


def priced_usage(
    billing: BillingTables, workloads: WorkloadPatterns = HAZARD_WORKLOADS
) -> DataFrame:
    """Build the budget view: one row per usage record, job and flow name version, and effective price."""
    jobs, flows = (
        names.drop("change_time") for names in (billing.job_names, billing.flow_names)
    )
    usage = _with_resource_ids(billing.usage)
    if not (is_auto_broadcastable(jobs) and is_auto_broadcastable(flows)):
        usage = _filter_covered_ids(usage, jobs, flows, workloads)
    attributed = _join_workloads(usage, jobs, flows, workloads, spread_by="record_id")
    columns = [
        "record_id",
        "usage_date",
        "usage_start_time",
        "sku_name",
        "usage_quantity",
    ]
    return with_cost(
        attributed.select(*columns, "resource_name"), get_price_periods(billing.prices)
    )


def build_cost_facts(
    billing: BillingTables,
    by: Sequence[str] = ("usage_date", "sku_name"),
    workloads: WorkloadPatterns = HAZARD_WORKLOADS,
) -> DataFrame:
    """Build a pre-aggregated ``priced_usage``, with row counts in ``records`` and totals in ``cost_usd``.

    Usage is aggregated by resource and the ``by`` columns before the name join, and duplicate names
    are collapsed into counts. This keeps high-volume jobs from skewing the join.
    """
    usage_totals = (
        with_cost(_with_resource_ids(billing.usage), get_price_periods(billing.prices))
        .groupBy("job_id", "pipeline_id", *by)
        .agg(F.sum("cost_usd").alias("cost_usd"), count("*").alias("records"))
    )
    weighted_measures = [
        (col(name) * col("versions")).alias(name) for name in ("cost_usd", "records")
    ]
    return _with_name_version_counts(usage_totals, billing, workloads).select(
        "resource_name", *by, *weighted_measures
    )


def audit_overcount(
    billing: BillingTables, workloads: WorkloadPatterns = HAZARD_WORKLOADS
) -> DataFrame:
    """Break down the budget view's monthly cost into actual spend and overcounting by cause.

    Causes are applied cumulatively: duplicate records, then overlapping prices, then name versions.
    """
    records = _with_resource_ids(billing.usage)
    deduplicated = records.groupBy(*records.columns).agg(count("*").alias("copies"))
    copies = col("copies")
    month = first_of_month(col("usage_date")).alias("month")
    resource_costs = (
        with_cost(deduplicated, build_price_timeline(billing.prices))
        .groupBy("job_id", "pipeline_id", month)
        .agg(
            total("cost_usd").alias("once"),
            total(col("cost_usd") * copies).alias("all_copies"),
            total(col("usage_quantity") * col("listed_usd") * copies).alias(
                "all_prices"
            ),
        )
    )
    attributed = _with_name_version_counts(resource_costs, billing, workloads)
    workload_costs = attributed.groupBy(*resource_costs.columns).agg(
        *sum_columns("versions")
    )
    budget_view_cost = F.sum(col("all_prices") * col("versions"))
    return workload_costs.groupBy("month").agg(
        budget_view_cost.alias("budget_view_usd"),
        F.sum("once").alias("spent_usd"),
        (F.sum("all_copies") - F.sum("once")).alias("repeated_records_usd"),
        (F.sum("all_prices") - F.sum("all_copies")).alias("overlapping_prices_usd"),
        (budget_view_cost - F.sum("all_prices")).alias("name_versions_usd"),
    )


def compute_chargeback(billing: BillingTables) -> DataFrame:
    """Compute the whole account's monthly spend by resource name as of the time of usage.

    Records are aggregated by resource and timestamp before the as-of joins. Rows that match a job name
    are immediately rolled up by month, so only unmatched rows need a flow name lookup.
    """
    month = first_of_month(col("usage_date")).alias("month")
    job_name = col("job_name")
    spend_by_timestamp = (
        with_cost(
            _with_resource_ids(billing.usage).distinct(),
            build_price_timeline(billing.prices),
        )
        .groupBy("job_id", "pipeline_id", "usage_start_time", month)
        .agg(*spend_aggregates())
    )
    with_job_names = _with_name_as_of_usage(
        materialize(spend_by_timestamp), billing.job_names, "job_id", "job_name"
    )
    flow_join_keys = [
        when(job_name.isNull(), col(n)).alias(n)
        for n in ("pipeline_id", "usage_start_time")
    ]
    partial_totals = with_job_names.groupBy("job_name", "month", *flow_join_keys).agg(
        *sum_columns(*_SPEND_COLUMNS)
    )
    attributed = _with_name_as_of_usage(
        materialize(partial_totals), billing.flow_names, "pipeline_id", "flow_name"
    )
    resource_name = coalesce(job_name, "flow_name", lit("(unattributed)")).alias(
        "resource_name"
    )
    return attributed.groupBy(resource_name, "month").agg(*sum_columns(*_SPEND_COLUMNS))


def _with_resource_ids(usage: DataFrame) -> DataFrame:
    return usage.select(
        "*", "usage_metadata.job_id", "usage_metadata.pipeline_id"
    ).drop("usage_metadata")


def _filter_covered_ids(
    usage: DataFrame, jobs: DataFrame, flows: DataFrame, workloads: WorkloadPatterns
) -> DataFrame:
    """Filter usage to the covered ids. These are few, so other usage is dropped in the scan, not shuffled."""
    for names, key, pattern in (
        (jobs, "job_id", workloads.jobs),
        (flows, "pipeline_id", workloads.flows),
    ):
        covered_ids = names.filter(col("name").rlike(pattern)).select(
            key, lit(True).alias(f"covered_{key}")
        )
        usage = left_join_salting_nulls(
            usage,
            broadcast_if_small(covered_ids.distinct()),
            key,
            spread_by="record_id",
        )
    return usage.filter("covered_job_id OR covered_pipeline_id")


def _join_workloads(
    usage: DataFrame,
    jobs: DataFrame,
    flows: DataFrame,
    workloads: WorkloadPatterns,
    spread_by: str,
) -> DataFrame:
    """Join usage to job and flow names, keeping rows where either matches its workload pattern."""
    name = col("name")
    jobs = jobs.withColumn("job_covered", name.rlike(workloads.jobs))
    flows = flows.withColumn("flow_covered", name.rlike(workloads.flows))
    usage = left_join_salting_nulls(
        usage, jobs.withColumnRenamed("name", "job_name"), "job_id", spread_by
    )
    usage = left_join_salting_nulls(
        usage, flows.withColumnRenamed("name", "flow_name"), "pipeline_id", spread_by
    )
    covered_usage = usage.filter("job_covered OR flow_covered")
    return covered_usage.withColumn("resource_name", coalesce("job_name", "flow_name"))


def _with_name_version_counts(
    usage: DataFrame, billing: BillingTables, workloads: WorkloadPatterns
) -> DataFrame:
    """Apply ``_join_workloads``, collapsing versions with the same names into a ``versions`` count."""
    jobs = billing.job_names.groupBy("job_id", "name").agg(
        count("*").alias("job_versions")
    )
    flows = billing.flow_names.groupBy("pipeline_id", "name").agg(
        count("*").alias("flow_versions")
    )
    version_count = coalesce("job_versions", lit(1)) * coalesce("flow_versions", lit(1))
    hashed_usage = usage.withColumn("resource", F.hash("job_id", "pipeline_id"))
    attributed = _join_workloads(
        hashed_usage, jobs, flows, workloads, spread_by="resource"
    )
    return attributed.withColumn("versions", version_count).drop("resource")


def _with_name_as_of_usage(
    usage: DataFrame, names: DataFrame, key: str, output_column: str
) -> DataFrame:
    change_time = col("change_time").alias("usage_start_time")
    versions = (
        names.filter("name IS NOT NULL")
        .groupBy(key, change_time)
        .agg(F.max("name").alias(output_column))
    )
    return as_of_join(usage, versions, [key], "usage_start_time", _hour_slot)


def _hour_slot(instant: Column) -> Column:
    return time_slot_index(instant, HOUR)
