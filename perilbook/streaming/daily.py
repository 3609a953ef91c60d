"""Streaming daily aggregates: hazard activity per state and spend per product."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from perilbook.functions.columns import sum_columns
from perilbook.functions.times import year_month_key
from perilbook.operators.keyed import union_by_name, drop_metadata_columns
from perilbook.plans.activity.rollup import (
    KEYS,
    CleanedSources,
    aggregate_daily_measures,
)
from perilbook.plans.costs.prices import (
    build_price_timeline,
    spend_aggregates,
    with_cost,
)
from perilbook.sources.tables import AppendTable, KeyedTable, create_empty_df
from perilbook.streaming.sinks import append_batch, for_each_batch, upsert_changes
from perilbook.warehouse import Warehouse


def update_state_activity(
    warehouse: Warehouse, sightings: CleanedSources, states: DataFrame
) -> DataFrame:
    """Update the daily rollup's quake and alert measures from each source's stream of sightings."""
    table_name = "live/daily_activity"
    table = KeyedTable(
        warehouse.folder(table_name), KEYS, year_month_key(col("activity_date"))
    )
    return upsert_changes(
        aggregate_daily_measures(sightings, states),
        table,
        warehouse.checkpoint(table_name),
    )


def update_spend(
    warehouse: Warehouse, usage: DataFrame, prices: DataFrame
) -> DataFrame:
    """Update spend per day and product, counting each usage record exactly once.

    The stream is stateless: each micro-batch is deduplicated against a ledger of processed records.
    Duplicates share a usage date, so the ID lookup is limited to the dates present in the batch.
    """
    keys = ["usage_date", "sku_name"]
    table_name = "live/daily_spend"
    records = usage.select("record_id", *keys, "usage_start_time", "usage_quantity")
    ledger = AppendTable(
        warehouse.folder("live/usage"),
        lambda: create_empty_df(warehouse.spark, records.schema),
    )
    table = KeyedTable(
        warehouse.folder(table_name), keys, year_month_key(col("usage_date"))
    )
    price_timeline = build_price_timeline(prices)
    checkpoint = warehouse.checkpoint(table_name)

    def aggregate_spend(usage_df: DataFrame) -> DataFrame:
        return (
            with_cost(usage_df, price_timeline).groupBy(*keys).agg(*spend_aggregates())
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        in_batch_dates = col("usage_date").isin(
            batch_df.agg(collect_set("usage_date")).first()[0]
        )
        processed_records = ledger.read(up_to=batch_id - 1).filter(in_batch_dates)
        new_records = batch_df.distinct().join(
            processed_records, "record_id", "left_anti"
        )
        append_batch(
            ledger, new_records.sortWithinPartitions("usage_date"), batch_id, checkpoint
        )
        if table.notes().get("batch") != batch_id:
            new_spend = aggregate_spend(ledger.read(after=batch_id - 1))
            combined = (
                union_by_name([new_spend, table.read().filter(in_batch_dates)])
                if table.version()
                else new_spend
            )
            table.upsert(
                combined.groupBy(*keys).agg(
                    *sum_columns(*new_spend.drop(*keys).columns)
                ),
                {"batch": batch_id},
            )

    for_each_batch(records, process_batch, checkpoint)
    return (
        drop_metadata_columns(table.read())
        if table.version()
        else aggregate_spend(ledger.template())
    )
