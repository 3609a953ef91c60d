"""Poisson model of monthly storm counts with a per-state level, seasonality and a shared trend.

The likelihood factorizes on a full grid of states, months and years. The state and month factors
are their shares of all events, so only the growth rate has to be fitted, using the yearly totals.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, sequence, try_divide

from perilbook.models.damage import LAST_TRAINING_YEAR
from perilbook.plans.states import with_state_by_name
from perilbook.sources.scratch import materialize


def forecast_counts(
    storms: DataFrame,
    states: DataFrame,
    last_training_year: int = LAST_TRAINING_YEAR,
    horizon_years: int = 2,
) -> DataFrame:
    """Return expected and actual event counts per state and month for the years after training."""
    grid_keys = ["state_abbr", "event_year", "event_month"]
    counts = materialize(with_state_by_name(storms, states).groupBy(*grid_keys).count())
    train_df = counts.filter(col("event_year") <= last_training_year)
    yearly_counts = dict(train_df.groupBy("event_year").sum("count").collect())
    trend = forecast_yearly_totals(yearly_counts, last_training_year, horizon_years)

    def compute_shares(key: str) -> DataFrame:
        share = try_divide(F.sum("count"), lit(sum(yearly_counts.values())))
        return train_df.groupBy(key).agg(share.alias(f"{key}_share"))

    trend_map = create_map(*(lit(part) for entry in trend.items() for part in entry))
    grid = states.select(
        "state_abbr", explode(trend_map).alias("event_year", "year_total")
    )
    expected = col("year_total") * col("state_abbr_share") * col("event_month_share")
    return (
        grid.withColumn("event_month", explode(sequence(lit(1), lit(12))))
        .join(compute_shares("state_abbr"), "state_abbr", "left")
        .join(compute_shares("event_month"), "event_month", "left")
        .join(counts, grid_keys, "left")
        .select(
            *grid_keys,
            expected.alias("expected_events"),
            col("count").alias("actual_events"),
        )
        .fillna(0)
    )


def forecast_yearly_totals(
    yearly_counts: Mapping[int, int], last_year: int, horizon_years: int
) -> dict[int, float]:
    """Forecast event totals for the years after ``last_year``. Missing years count as zero events.

    Bisects for the maximum-likelihood growth rate, where the model's mean year equals the observed one.
    """
    total = sum(yearly_counts.values())
    first_year = min(yearly_counts, default=last_year)
    forecast_years = range(last_year + 1, last_year + 1 + horizon_years)
    if first_year == last_year:
        return dict.fromkeys(forecast_years, float(total))
    if len(yearly_counts) == 1:
        return dict.fromkeys(forecast_years, 0.0)

    year_offsets = np.arange(first_year - last_year, 1)
    mean_offset = (
        sum((year - last_year) * count for year, count in yearly_counts.items()) / total
    )

    def compute_share(year_offset: np.ndarray | int, log_growth: float) -> np.ndarray:
        return np.exp(
            log_growth * year_offset - np.logaddexp.reduce(log_growth * year_offsets)
        )

    low, high = -60.0, 60.0
    while high - low > 1e-13:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if compute_share(year_offsets, mid) @ year_offsets < mean_offset
            else (low, mid)
        )
    return {
        year: total * float(compute_share(year - last_year, low))
        for year in forecast_years
    }
