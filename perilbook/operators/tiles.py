"""A salted equi-join with an expensive extra condition, for keys that may be skewed on both sides."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from perilbook.operators.keyed import materialize_lookup, union_by_name

# Approximate maximum number of rows per side for one salted join key.
TILE_ROWS = 2_000

# Salt columns. A tile pairs one bucket of a key's left rows with one bucket of its right rows.
TILE_KEYS = ["_left", "_right"]


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    how: str = "inner",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Join on the keys and the condition. The two sides must share no column names except the keys.

    Spark balances joins by bytes, but a key's cost grows with the product of its two row counts.
    When the right side has a skewed key, skewed keys are therefore salted into buckets, and each
    pair of buckets gets its own join key. ``how`` is ``inner`` or ``left_semi``; the latter stops
    at a row's first match in each tile, and so may return the row more than once.
    """
    keys = list(keys)
    if not right.groupBy(*keys).count().filter(col("count") > tile_rows).isEmpty():
        left, right = assign_tiles(left, right, keys, tile_rows)
        keys += TILE_KEYS
    right_keys = {key: f"{key}_of_right" for key in keys}
    key_conditions = [
        col(key) == col(right_key) for key, right_key in right_keys.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_keys), [*key_conditions, condition], how
    )
    return joined.drop(*TILE_KEYS, *right_keys.values())


def assign_tiles(
    left: DataFrame, right: DataFrame, keys: list[str], tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_KEYS``, replicating rows so that each left/right pair with the same key shares one tile."""
    skewed_keys = materialize_lookup(_find_skewed_keys(left, right, keys, tile_rows))
    return (
        _salt_and_replicate(left, skewed_keys, keys, own="_left", other="_right"),
        _salt_and_replicate(right, skewed_keys, keys, own="_right", other="_left"),
    )


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: list[str], tile_rows: int
) -> DataFrame:
    """Return the keys that need multiple tiles, with the number of salt buckets on each side."""
    sides = {"_left": left, "_right": right}
    combined = union_by_name(
        side.select(*keys, lit(1).alias(name)) for name, side in sides.items()
    )
    bucket_counts = [
        greatest(ceil(count(name) / tile_rows), lit(1)).alias(name) for name in sides
    ]
    return combined.groupBy(*keys).agg(*bucket_counts).filter(greatest(*sides) > 1)


def _salt_and_replicate(
    df: DataFrame, skewed_keys: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Hash each row into a salt bucket on its own side and replicate it for every bucket on the other."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.join(skewed_keys, keys, "left")
        .fillna(1, [own, other])
        .withColumn(own, pmod(xxhash64(*df.columns), col(own)))
        .withColumn(other, explode(sequence(lit(0), col(other) - 1)))
        .repartition(num_partitions, *keys, *TILE_KEYS)
    )
