"""Spend tracking against the budget. All ``facts`` arguments come from ``billing.build_cost_facts``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, unix_date

from perilbook.config import load_dataset
from perilbook.functions.columns import total
from perilbook.operators.keyed import union_by_name
from perilbook.operators.measures import ReportDataset
from perilbook.operators.ordered import cumulative_frame
from perilbook.sources.scratch import materialize

BUDGET_CAP_USD = 400


def build_cost_dataset(cap_usd: float = BUDGET_CAP_USD) -> ReportDataset:
    """Load the dimensions and measures of the cost reports."""
    return load_dataset("cost", cap_usd=cap_usd)


def aggregate_cost_by(facts: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate total cost by the given dimensions."""
    return build_cost_dataset().by(facts, dimensions, ["total_cost_usd"])


def build_dashboard_panels(
    facts: DataFrame, cap_usd: float = BUDGET_CAP_USD
) -> DataFrame:
    """Compute all cost measures overall, by resource and by day, keyed by ``panel`` and ``label``."""
    dataset = build_cost_dataset(cap_usd)
    aggregates = [F.sum(name).alias(name) for name in ("cost_usd", "records")]
    daily_totals = materialize(
        facts.groupBy("resource_name", "usage_date").agg(*aggregates)
    )

    def build_panel(name: str, *dimension: str) -> DataFrame:
        label = col(*dimension).cast("string") if dimension else lit("all")
        aggregated = dataset.by(daily_totals, dimension)
        return aggregated.select(
            lit(name).alias("panel"), label.alias("label"), *dataset.measures
        )

    return union_by_name(
        [
            build_panel("total"),
            build_panel("resource", "resource_name"),
            build_panel("day", "usage_date"),
        ]
    )


def compute_running_total(
    facts: DataFrame, cap_usd: float = BUDGET_CAP_USD
) -> DataFrame:
    """Compute daily and cumulative cost per resource and for ``(all)``, flagging when the cap is first reached."""
    keys = ["resource_name", "usage_date"]
    daily_costs = facts.groupingSets([keys, ["usage_date"]], *keys).agg(
        total("cost_usd").alias("day_cost_usd")
    )
    cumulative_window = cumulative_frame(
        Window.partitionBy("resource_name").orderBy("usage_date")
    )
    at_cap = col("running_cost_usd") >= cap_usd
    return (
        daily_costs.withColumn(
            "running_cost_usd", F.sum("day_cost_usd").over(cumulative_window)
        )
        .withColumn(
            "cap_reached", at_cap & (count_if(at_cap).over(cumulative_window) == 1)
        )
        .fillna("(all)", "resource_name")
    )


def forecast_cost_trend(facts: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Fit a least-squares trend to each resource's daily cost and forecast its total over the horizon.

    Every resource is fitted over the full date range of ``facts``. Days without usage have zero cost
    and do not affect the sums, so the fit is computed in closed form without gap filling.
    """
    by_day = facts.groupBy("resource_name", unix_date("usage_date").alias("day"))
    daily_costs = materialize(by_day.agg(total("cost_usd").alias("cost")))
    first_day, last_day = (
        bound or 0 for bound in daily_costs.agg(F.min("day"), F.max("day")).first()
    )
    num_days = last_day - first_day + 1
    midpoint = (first_day + last_day) / 2
    sum_of_squares = num_days * (num_days**2 - 1) / 12

    mean = F.sum("cost") / num_days
    slope = (
        F.sum((col("day") - midpoint) * col("cost")) / sum_of_squares
        if sum_of_squares
        else lit(0.0)
    )
    # The sum of a linear trend over a range is its value at the range's midpoint times the number of days.
    forecast = (mean + slope * ((num_days + horizon_days) / 2)) * horizon_days
    return daily_costs.groupBy("resource_name").agg(
        mean.alias("mean_daily_usd"),
        slope.alias("slope_usd"),
        greatest(forecast, lit(0.0)).alias(f"next_{horizon_days}d_usd"),
    )
