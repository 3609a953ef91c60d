"""Approximate distinct counts of quakes and alerts over any date range, from daily HyperLogLog sketches.

Daily distinct counts are not additive, because an id may appear in several states or on several days.
Sketches can be merged instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from perilbook.plans.activity.rollup import KEYS, CleanedSources, locate_records

# 2^14 registers take at most 16 KB and have a standard error of 0.8 percent.
SKETCH_BITS = 14


def daily_id_sketches(sightings: CleanedSources, states: DataFrame) -> DataFrame:
    """Count sightings and build an HLL sketch of their ids per source, state and day."""
    # Hash the ids first: sketches ignore empty strings, which are valid ids.
    id_sketch = hll_sketch_agg(xxhash64("id"), SKETCH_BITS)
    grouped = locate_records(sightings, states, "id").groupBy("source", *KEYS)
    return grouped.agg(count("*").alias("sightings"), id_sketch.alias("ids"))


def estimate_distinct_by_state_and_month(sketches: DataFrame) -> DataFrame:
    """Sum sightings and estimate distinct ids per source, state and month, with totals labeled ``all``."""
    monthly = sketches.withColumn("month", date_format("activity_date", "yyyy-MM"))
    grouping_sets = [
        ["source", *keys]
        for keys in (["state_abbr", "month"], ["state_abbr"], ["month"], [])
    ]
    estimates = monthly.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("sightings").alias("sightings"),
        hll_sketch_estimate(hll_union_agg("ids")).alias("approx_ids"),
    )
    return estimates.fillna("all", ["state_abbr", "month"])
