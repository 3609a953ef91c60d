"""Tests for the physical plan properties that performance at scale depends on."""

import re

from pyspark.sql.functions import col

from perilbook.operators.keyed import broadcast_if_small
from perilbook.plans.costs.queries import priced_usage, usage_pricing_audit
from perilbook.plans.storms.queries import flags_by_check
from perilbook.plans.views import Views
from perilbook.session import tuned
from perilbook.sources.inputs import SPREAD_POLLS_SETTING
from tests.comparison import assert_same_rows, get_physical_plan, run_sql_file


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_rollup_uses_only_broadcast_joins_and_prunes_narrative_columns(
    spark, sample_dir
):
    plan = get_physical_plan(Views(spark, sample_dir).rollup())
    assert count("BroadcastHashJoin", plan) == count(r"\w+Join", plan) == 4
    assert "narrative" not in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_rollup_scans_each_source_once_and_shuffles_partial_sums(spark, sample_dir):
    plan = get_physical_plan(Views(spark, sample_dir).rollup())
    assert [
        plan.count(f"{name}.parquet")
        for name in ("quake_polls", "alert_polls", "storm_rows")
    ] == [1] * 3
    assert plan.count("hashpartitioning(state_abbr") == 1
    assert "partial_sum" in plan


def test_storm_deduplication_uses_partial_window_group_limit(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 1, Partial",
        get_physical_plan(Views(spark, sample_dir).storm_events()),
    )


def test_usage_pricing_uses_only_broadcast_joins(spark, sample_dir):
    for query in (priced_usage, usage_pricing_audit):
        plan = get_physical_plan(query(spark, sample_dir))
        assert count("BroadcastHashJoin", plan) == count(r"\w+Join", plan) > 0


def test_currency_filter_is_pushed_down(spark, sample_dir):
    assert "EqualTo(currency_code,USD)" in get_physical_plan(
        priced_usage(spark, sample_dir)
    )


def test_quality_checks_share_one_scan_with_column_pruning(spark, sample_dir):
    plan = get_physical_plan(flags_by_check(spark, sample_dir))
    assert count("Scan", plan) == count("Exchange", plan) == 1
    assert "damage" not in plan


def test_lookup_above_max_rows_is_not_broadcast(spark):
    facts_df, lookup_df = (
        spark.createDataFrame([(n,) for n in range(5)], "key int") for _ in range(2)
    )
    assert "Broadcast" in get_physical_plan(
        facts_df.join(broadcast_if_small(lookup_df, max_rows=5), "key")
    )
    assert "Broadcast" not in get_physical_plan(
        facts_df.join(broadcast_if_small(lookup_df, max_rows=4), "key")
    )


def test_year_filter_prunes_cleaned_storm_partitions(spark, warehouse, odd_dir):
    warehouse.storms().replace(Views(spark, odd_dir).storms())
    plan = get_physical_plan(
        warehouse.storms().read().filter(col("event_year") == 2022)
    )
    assert re.search(r"PartitionFilters: .*event_year#\d+ = 2022", plan)


def test_workload_filter_is_applied_before_usage_shuffle(spark, sample_dir):
    with tuned(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(shuffled_df := priced_usage(spark, sample_dir))
        assert_same_rows(shuffled_df, run_sql_file("priced_usage", sample_dir))
    # The plan lists operators bottom-up, starting from the usage scan.
    workload_filter = re.search(
        r"Condition : \(covered_job_id#\d+ OR covered_pipeline_id", plan
    )
    assert (
        workload_filter.start()
        < re.search(r"^\(\d+\) Exchange\nInput .*record_id", plan, re.M).start()
    )


def test_repartitioning_polls_does_not_change_rollup(spark, sample_dir):
    repartitioned_df = Views(spark, sample_dir).rollup()
    with tuned(spark, {SPREAD_POLLS_SETTING: "0"}):
        baseline_df = Views(spark, sample_dir).rollup()
    assert [
        get_physical_plan(df).count("hashpartitioning(poll_id")
        for df in (repartitioned_df, baseline_df)
    ] == [2, 0]
    assert_same_rows(baseline_df, repartitioned_df)
