"""Verification of alerts against subsequently reported storms.

An alert *covers* a storm event if it includes the event's zone and is active when the event begins.
Both functions expect the output of ``map_storms_to_zones`` and one row per alert.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from perilbook.functions.columns import total
from perilbook.functions.times import whole_seconds_between
from perilbook.operators.intervals import coverage_by_group, with_covering_intervals
from perilbook.operators.keyed import union_by_name
from perilbook.plans.alerts.coverage import explode_zone_periods
from perilbook.sources.scratch import materialize


def compute_lead_times(zoned_storms: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count the alerts covering each storm event and compute the lead time of the earliest one."""
    alert_periods = explode_zone_periods(alerts).select("ugc", "id", "start", "end")
    return with_covering_intervals(
        zoned_storms, alert_periods, ["ugc"], "begin_time"
    ).select(
        *zoned_storms.columns,
        col("covering").alias("alerts"),
        col("earliest.id").alias("first_alert_id"),
        whole_seconds_between(col("earliest.start"), col("begin_time")).alias(
            "lead_seconds"
        ),
    )


def compute_verification_metrics(
    zoned_storms: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Compute the verified alert count and false alarm ratio per office and alert type."""
    group_keys = ["sender_name", "event"]
    issued_alerts = materialize(
        alerts.select("id", *group_keys, "zones", "effective", "expires")
    )
    coverage = coverage_by_group(
        explode_zone_periods(issued_alerts),
        zoned_storms,
        ["ugc"],
        "begin_time",
        group_keys,
    )
    issued_count = count("issued")
    verified_count = total("hits")
    return (
        union_by_name(
            [issued_alerts.select(*group_keys, lit(True).alias("issued")), coverage]
        )
        .groupBy(*group_keys)
        .agg(
            issued_count.alias("alerts"),
            verified_count.alias("verified_alerts"),
            total("points").alias("storm_events"),
            ((issued_count - verified_count) / issued_count).alias("false_alarm_ratio"),
        )
    )
