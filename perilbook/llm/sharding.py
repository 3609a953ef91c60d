"""Shuffle rows uniformly into exactly sized shards, with one exchange and no global sort.

Each input partition is permuted locally. A communication matrix, sampled from the hypergeometric
distribution implied by a uniform permutation, determines how many of its rows go to each shard. Each shard
is then permuted again (Gustedt, "Efficient sampling of random permutations", 2008). This is done by hashing
its rows into random buckets (cells) and concatenating them, so that no task has to hold an entire shard.
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from perilbook.llm.columns import temp_column_name, materialize_all_columns
from perilbook.sources.folders import Folder
from perilbook.sources.scratch import new_scratch_folder, stored

# Spark stores the row index within a partition in the lower 33 bits of ``monotonically_increasing_id``.
_RANK_BITS = 33


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    seed: int = 0,
    rows_per_cell: int = 20_000,
    max_entries: int = 2**20,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's contiguous position in its shard. Both are zero-based.

    Shard sizes differ by at most one row, with the extra rows in the lowest-numbered shards. Assignment
    ignores column values, so nulls, long texts, duplicate rows and hot keys need no special handling.
    Empty input returns an empty DataFrame. The result is deterministic for a given seed and input
    partitioning, and its partitions are ordered by shard and slot.

    The communication matrix and the cell lookup table are broadcast. Each is limited to ``max_entries``
    entries, or one per shard if that is more. Above the limit, adjacent partitions share a matrix row and
    cells exceed ``rows_per_cell``; the shuffle remains uniform.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    row_id_col, shard_col, cell_col, offset_col = (temp_column_name() for _ in range(4))
    hashed_df = df.withColumn(
        row_id_col, xxhash64(lit(seed), monotonically_increasing_id())
    )
    indexed_df = hashed_df.sortWithinPartitions(row_id_col).withColumn(
        row_id_col, monotonically_increasing_id()
    )
    # Materialize the row ids so that task retries produce the same shard assignments.
    indexed_df = materialize_all_columns(indexed_df)
    partition_sizes = dict(
        sorted(indexed_df.groupBy(shiftright(row_id_col, _RANK_BITS)).count().collect())
    ) or {0: 0}
    num_senders = min(len(partition_sizes), max(1, max_entries // shards))
    assigned_df = _assign_shards(
        indexed_df,
        row_id_col,
        partition_sizes,
        num_senders,
        shards,
        shard_col,
        np.random.default_rng(seed),
    )

    total_rows = sum(partition_sizes.values())
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells_per_shard = max(
        1,
        min(
            math.ceil(max(total_rows / rows_per_cell, shuffle_partitions) / shards),
            max_entries // shards,
        ),
    )
    sort_key = xxhash64(row_id_col, lit(seed))
    assigned_df = assigned_df.withColumn(
        cell_col,
        (
            col(shard_col) * cells_per_shard
            + pmod(xxhash64(sort_key), lit(cells_per_shard))
        ).cast("int"),
    )
    # Counting rows per cell scans only the row id column.
    preceding_rows = F.sum("count").over(
        Window.partitionBy(shard_col).orderBy(cell_col)
    ) - col("count")
    cell_offsets_df = stored(
        assigned_df.groupBy(shard_col, cell_col)
        .count()
        .select(cell_col, preceding_rows.alias(offset_col))
    )

    shuffled_df = assigned_df.join(
        broadcast(cell_offsets_df), cell_col, "left"
    ).repartitionById(shards * cells_per_shard, cell_col)
    slot = (
        col(offset_col)
        + row_number().over(
            Window.partitionBy(shard_col, cell_col).orderBy(sort_key, row_id_col)
        )
        - 1
    )
    return shuffled_df.withColumns({"shard": col(shard_col), "slot": slot}).drop(
        row_id_col, shard_col, cell_col, offset_col
    )


def write_shards(df: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Shuffle the rows and write them to a new directory as Parquet, partitioned by ``shard``.

    Reading a shard's files in ascending part number yields rows in slot order. Empty shards have no directory.
    """
    sorted_df = shuffle_into_shards(df, shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _assign_shards(
    df: DataFrame,
    row_id_col: str,
    partition_sizes: dict[int, int],
    num_senders: int,
    shards: int,
    shard_col: str,
    rng: np.random.Generator,
) -> DataFrame:
    """Assign shards by splitting each sender's permuted rows into ranges sized by the communication matrix."""
    partition_groups = np.array_split(
        np.array(list(partition_sizes.values()), np.int64), num_senders
    )
    base_size, remainder = divmod(sum(partition_sizes.values()), shards)
    shard_sizes = base_size + (np.arange(shards) < remainder)
    matrix = communication_matrix(
        [group.sum() for group in partition_groups], shard_sizes, rng
    )

    # Map each partition to its sender and its row offset within that sender.
    offsets = ((np.cumsum(group) - group).tolist() for group in partition_groups)
    locations = [
        [sender, offset]
        for sender, sender_offsets in enumerate(offsets)
        for offset in sender_offsets
    ]
    location_col = temp_column_name()
    boundaries_col = temp_column_name()
    df = _join_lookup(
        df,
        shiftright(row_id_col, _RANK_BITS),
        dict(zip(partition_sizes, locations)),
        location_col,
    )
    df = _join_lookup(
        df,
        col(location_col)[0],
        dict(enumerate(np.cumsum(matrix, axis=1).tolist())),
        boundaries_col,
    )

    # Binary search for the number of ranges that end at or before the row's rank.
    rank = col(location_col)[1] + col(row_id_col).bitwiseAND(2**_RANK_BITS - 1)
    df = df.withColumn(shard_col, lit(0))
    for bit in reversed(range((shards - 1).bit_length())):
        candidate_shard = col(shard_col) + (1 << bit)
        reached_boundary = get(boundaries_col, candidate_shard - 1) <= rank
        df = df.withColumn(
            shard_col, when(reached_boundary, candidate_shard).otherwise(col(shard_col))
        )
    return df.drop(location_col, boundaries_col)


def communication_matrix(
    sender_totals: list[int], receiver_totals: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample how many rows a uniform permutation moves from each sender to each receiver, given their totals."""
    capacity = np.array(receiver_totals, np.int64)
    matrix = np.zeros((len(sender_totals), len(capacity)), np.int64)
    for sender, num_rows in enumerate(sender_totals):
        matrix[sender] = _sample_hypergeometric(capacity, num_rows, rng)
        capacity -= matrix[sender]
    return matrix


def _sample_hypergeometric(
    capacity: np.ndarray, num_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``num_draws`` free slots uniformly without replacement and return the count per receiver.

    NumPy's sampler requires a population below one billion. Use Bernoulli sampling instead to get a uniform
    subset of roughly the right size, then subsample it if too large or top it up from the rest if too small.
    """
    sampled = np.zeros_like(capacity)
    while num_draws:
        subset = rng.binomial(capacity, num_draws / capacity.sum())
        if subset.sum() > num_draws:
            capacity = subset
        else:
            sampled = sampled + subset
            capacity = capacity - subset
            num_draws = num_draws - subset.sum()
    return sampled


def _join_lookup(
    df: DataFrame, join_key: Column, lookup: dict[int, list[int]], output_col: str
) -> DataFrame:
    """Broadcast join a lookup of integer lists, whose size is bounded by the matrix size or partition count."""
    spark = df.sparkSession
    key_col = temp_column_name()
    folder = Folder(spark, new_scratch_folder(spark))
    lines = (
        json.dumps({"key": key, "numbers": values}) for key, values in lookup.items()
    )
    folder.write_text("lists.json", "\n".join(lines))
    lookup_df = spark.read.json(
        folder.pattern("lists.json"), "key bigint, numbers array<bigint>"
    )
    return df.join(
        broadcast(lookup_df.toDF(key_col, output_col)), join_key == col(key_col), "left"
    ).drop(key_col)
