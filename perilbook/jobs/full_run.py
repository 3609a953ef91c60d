"""Run an environment's jobs end to end and reconcile each source's row counts across layers."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from perilbook.config import load_rules
from perilbook.functions.columns import sum_columns
from perilbook.jobs.daily_rollup import run_daily_job
from perilbook.jobs.feed_ingest import ingest_feeds
from perilbook.jobs.parallel import side_by_side
from perilbook.jobs.storm_load import run_storm_job
from perilbook.operators.keyed import union_by_name
from perilbook.plans.activity.rollup import HAZARDS
from perilbook.plans.feeds.cleaning import FEEDS
from perilbook.plans.feeds.raw import feature_count
from perilbook.plans.views import Views
from perilbook.sources.extracts import stage_extracts, stage_state_list
from perilbook.warehouse import Warehouse


def run_full_pipeline(warehouse: Warehouse, inputs: Views) -> None:
    """Load feeds and storms from the input tables in parallel, then refresh the daily rollup."""

    def load_storms() -> None:
        stage_extracts(inputs.storm_lines(), warehouse.staging())
        run_storm_job(warehouse, load_rules(), inputs.as_of)

    load_feeds = partial(ingest_feeds, warehouse, inputs.polls, keep_rejects=True)
    side_by_side(warehouse.spark, [load_feeds, load_storms])
    run_daily_job(warehouse, stage_state_list(inputs.table("state_codes")))


def reconcile_row_counts(warehouse: Warehouse, inputs: Views) -> DataFrame:
    """Count each source's rows in the input and in every warehouse layer."""
    one = lit(1)
    count_dfs = [
        _aggregate_source_counts("storms", inputs.storm_lines(), input_rows=count("*")),
        _aggregate_source_counts(
            "storms",
            warehouse.storm_events().read(),
            bronze_rows=one,
            bronze_records=one,
        ),
    ]
    for feed in FEEDS:
        raw_df = warehouse.raw(feed).read()
        count_dfs.append(
            _aggregate_source_counts(
                feed.source, inputs.polls(feed), input_rows=count("*")
            )
        )
        count_dfs.append(
            _aggregate_source_counts(
                feed.source, raw_df, bronze_rows=one, bronze_records=feature_count()
            )
        )
    for source, cleaned_df in warehouse.cleaned().items():
        count_dfs.append(_aggregate_source_counts(source, cleaned_df, silver_rows=one))
    count_dfs.append(_gold_source_counts(warehouse.rollup().read()))

    count_cols = (
        "input_rows",
        "bronze_rows",
        "bronze_records",
        "silver_rows",
        "gold_records",
        "gold_rows",
    )
    return (
        union_by_name(count_dfs)
        .groupBy("source")
        .agg(*sum_columns(*count_cols), count_distinct("state").alias("states"))
    )


def _aggregate_source_counts(
    source: str, df: DataFrame, **count_exprs: Column
) -> DataFrame:
    """Select count expressions tagged with the source name. Aggregates return a row even for empty input."""
    columns = [expr.alias(name) for name, expr in count_exprs.items()]
    return df.select(lit(source).alias("source"), *columns)


def _gold_source_counts(rollup_df: DataFrame) -> DataFrame:
    """Unpivot each rollup row into per-source counts, omitting sources with no records in that row."""
    count_cols = [col(hazard.count).alias(source) for source, hazard in HAZARDS.items()]
    unpivoted_df = rollup_df.unpivot(
        "state_abbr", count_cols, "source", "gold_records"
    ).filter("gold_records > 0")
    return unpivoted_df.selectExpr(
        "source", "gold_records", "1 AS gold_rows", "state_abbr AS state"
    )
