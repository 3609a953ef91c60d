"""Helpers for unions and key-based joins, deduplication and upserts."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, nvl2, struct

from perilbook.sources.scratch import materialize

# Roughly tens of megabytes for rows with a few key and numeric columns.
MAX_BROADCAST_ROWS = 500_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_metadata_columns(df: DataFrame) -> DataFrame:
    """Drop underscore-prefixed metadata columns, such as processing times and partition numbers."""
    return df.drop(*(name for name in df.columns if name.startswith("_")))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow DataFrame and, if within ``max_rows``, hint a broadcast to avoid a shuffle join.

    Intended for checkpointed results. Spark knows the size of file sources but can only guess theirs.
    """
    return broadcast(df) if df.count() <= max_rows else df


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast a file-backed DataFrame. Does not trigger a job."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size_bytes) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table for joining to a much larger DataFrame, and broadcast it if small."""
    return broadcast_if_small(materialize(df))


def with_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-key aggregates to each row. The key must be non-null, and the input is read twice.

    A window would send a hot key to a single task. This join is either a broadcast join or, since
    both sides are plain shuffles, one whose skewed partitions adaptive query execution can split.
    """
    return df.join(materialize_lookup(df.groupBy(key).agg(*aggregates)), key)


def left_join_salting_nulls(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join on ``key``, salting null keys by ``spread_by`` to avoid skew. Null keys never match."""
    left_key = struct(
        col(key).alias("key"), nvl2(key, lit(0), F.hash(spread_by)).alias("salt")
    )
    right_key = struct(col(key).alias("key"), lit(0).alias("salt"))
    right_df = (
        lookup_df.filter(col(key).isNotNull()).withColumn("_key", right_key).drop(key)
    )
    return df.join(right_df, left_key == col("_key"), "left").drop("_key")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies a small limit within each task before the shuffle, so each task shuffles at most
    ``limit`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values."""
    return top_per_key(df, keys, [desc(name) for name in order_by], 1, "_age").drop(
        "_age"
    )


def upsert_rows(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` upserted with ``source_df``: replace matches, insert new keys, delete none.

    ``source_df`` must have unique keys and is read more than once.
    """
    # Compare keys as structs for null-safe equality.
    source_keys = broadcast_if_small(source_df.select(struct(*keys).alias("_key")))
    return union_by_name(
        [
            target_df.join(source_keys, struct(*keys) == col("_key"), "left_anti"),
            source_df,
        ]
    )
