"""Named queries on compute cost."""

from pyspark.sql import DataFrame, SparkSession

from perilbook.plans.costs import billing, budget, prices
from perilbook.plans.views import Views


def _load_cost_facts(spark: SparkSession, data_dir: str, *dimensions: str) -> DataFrame:
    return billing.build_cost_facts(Views(spark, data_dir).billing(), dimensions)


def priced_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hazard job and flow usage at the list price in effect at its start time."""
    return billing.priced_usage(Views(spark, data_dir).billing())


def budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend to date and its share of the budget cap."""
    return budget.build_cost_dataset().by(_load_cost_facts(spark, data_dir))


def cost_by_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per job or flow name."""
    return budget.aggregate_cost_by(_load_cost_facts(spark, data_dir), "resource_name")


def cost_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per day."""
    return budget.aggregate_cost_by(
        _load_cost_facts(spark, data_dir, "usage_date"), "usage_date"
    )


def cost_measures_by_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of the cost measures over resource, day and product."""
    return budget.build_cost_dataset().by_every_subset(
        _load_cost_facts(spark, data_dir, "usage_date", "sku_name")
    )


def budget_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative spend, overall and per resource, flagging the day it reached the cap."""
    return budget.compute_running_total(_load_cost_facts(spark, data_dir, "usage_date"))


def cost_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's spend trend and 30-day cost forecast."""
    return budget.forecast_cost_trend(_load_cost_facts(spark, data_dir, "usage_date"))


def budget_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the budget view's monthly cost into actual spend and overcounting."""
    return billing.audit_overcount(Views(spark, data_dir).billing())


def cost_by_name_at_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly chargeback for the whole account, counting each record once."""
    return billing.compute_chargeback(Views(spark, data_dir).billing())


def usage_pricing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit usage against the price list for gaps and overlaps."""
    views = Views(spark, data_dir)
    return prices.audit_pricing(
        views.table("compute_usage"), views.table("list_prices")
    )
