"""Window functions over groups that may be too large for one task.

Each group is split into blocks of consecutive rows that are processed independently. A second
window over one summary row per block supplies the values from preceding and following blocks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc_nulls_first,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from perilbook.operators.keyed import union_by_name
from perilbook.sources.scratch import materialize


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rows_before(window: WindowSpec) -> WindowSpec:
    """Return a window frame of all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def full_partition_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame spanning the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def split_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` into roughly equal blocks, adding the partition ID as ``_block``.

    Range boundaries are sampled, so the input is read twice. The result is checkpointed so that
    every consumer sees the same boundaries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_block", spark_partition_id())
    )


def running_totals(
    blocks: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a running total ``<name>`` and a grand total ``<name>_total`` for each non-null amount.

    ``blocks`` must come from ``split_into_blocks`` with the same ordering.
    """
    across_blocks = Window.orderBy("_block")
    within_block = Window.partitionBy("_block").orderBy(*order_by)
    block_totals = blocks.groupBy("_block").agg(
        *(F.sum(value).alias(n) for n, value in amounts.items())
    )
    offsets = block_totals.select(
        "_block",
        struct(
            *(F.sum(n).over(rows_before(across_blocks)).alias(n) for n in amounts)
        ).alias("_before"),
        *(
            F.sum(name).over(full_partition_frame(across_blocks)).alias(f"{name}_total")
            for name in amounts
        ),
    )
    running_total_cols = {
        name: zeroifnull(f"_before.{name}")
        + F.sum(value).over(cumulative_frame(within_block))
        for name, value in amounts.items()
    }
    return (
        blocks.join(offsets, "_block").withColumns(running_total_cols).drop("_before")
    )


def with_lag_and_lead(
    blocks: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add each row's ``position``, ``group_rows`` count and ``previous`` and ``next`` value within its key.

    ``blocks`` must come from ``split_into_blocks`` ordered by ``keys`` and then ``order_by``. Keys
    must be non-null, and the ordering must have no ties within a key.
    """
    across_blocks = Window.partitionBy(*keys).orderBy("_block")
    within_block = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    block_summaries = blocks.groupBy(*keys, "_block").agg(
        count("*").alias("rows"),
        min_by(value, struct(*order_by)).alias("head"),
        max_by(value, struct(*order_by)).alias("tail"),
    )
    block_context = struct(
        "rows",
        zeroifnull(F.sum("rows").over(rows_before(across_blocks))).alias("rows_before"),
        F.sum("rows").over(full_partition_frame(across_blocks)).alias("group_rows"),
        lag("tail").over(across_blocks).alias("previous"),
        lead("head").over(across_blocks).alias("next"),
    )
    joined_df = blocks.join(
        block_summaries.select(*keys, "_block", block_context.alias("_around")),
        [*keys, "_block"],
    )
    row_number = F.row_number().over(within_block)
    context = col("_around")
    return joined_df.withColumns(
        {
            "position": context["rows_before"] + row_number,
            "group_rows": context["group_rows"],
            "previous": when(row_number == 1, context["previous"]).otherwise(
                lag(value).over(within_block)
            ),
            "next": when(row_number == context["rows"], context["next"]).otherwise(
                lead(value).over(within_block)
            ),
        }
    ).drop("_around")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    on: str,
    block_fn: Callable[[Column], Column],
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its ``on`` value.

    With ``forward``, match the first right row at or after it instead. Right-side columns are null
    for unmatched rows and null keys. Right rows must be unique by ``keys`` and ``on``. ``block_fn``
    must bucket ``on`` while preserving its order, e.g. by truncating to the hour. No candidate pairs
    are generated, regardless of how many rows share a key.
    """
    value_cols = [name for name in right.columns if name not in (*keys, on)]
    sort_order = desc_nulls_first if forward else asc_nulls_first
    block_col = block_fn(col(on)).alias("_block")
    candidates = right.dropna(subset=list(keys)).select(
        *keys, on, block_col, struct(*value_cols).alias("_match")
    )
    probes = left.select("*", block_col, lit(True).alias("_is_probe"))

    def get_last_match(frame: WindowSpec) -> Column:
        return last("_match", ignorenulls=True).over(frame)

    block_end_matches = (
        union_by_name([candidates, probes.select(*keys, "_block")])
        .groupBy(*keys, "_block")
        .agg((min_by if forward else max_by)("_match", on).alias("_match"))
    )
    across_blocks = Window.partitionBy(*keys).orderBy(sort_order("_block"))
    block_start_matches = block_end_matches.withColumn(
        "_match", get_last_match(rows_before(across_blocks))
    )
    within_block = Window.partitionBy(*keys, "_block").orderBy(
        sort_order(on), asc_nulls_first("_is_probe")
    )
    return (
        union_by_name(
            [probes, candidates, block_start_matches.filter(col("_match").isNotNull())]
        )
        .withColumn("_match", get_last_match(cumulative_frame(within_block)))
        .filter("_is_probe")
        .select(*left.columns, "_match.*")
    )
