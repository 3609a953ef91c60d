"""Count each event's stronger predecessors within a radius and time window, including in dense swarms.

Most grid cells hold few events and are joined directly with neighbouring events. In a dense cell that
join would produce all pairs, so range counting is used instead: the events are recursively bisected in
space, and a partition that lies entirely within the radius is counted without pairwise comparisons.
"""

import sys
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from perilbook.functions.sphere import AXES, chord_length
from perilbook.functions.times import to_micros
from perilbook.operators.keyed import broadcast_if_small
from perilbook.operators.proximity import (
    GRID_KEYS,
    split_cells_into_boxes,
    is_earlier_neighbour,
    assign_grid_cells,
)
from perilbook.operators.tiles import TILE_KEYS, assign_tiles
from perilbook.sources.scratch import materialize

# The unique key of an event: the fields of its point, and its strength.
EVENT_KEYS = [*AXES, "t", "strength"]

# A cell with more events than this is considered dense.
DENSE_CELL_ROWS = 256

# Approximate maximum number of events per side that a task processes at once, which bounds its memory.
TILE_ROWS = 100_000

# Spatial partitions up to this size are compared pairwise instead of being split further.
_MIN_PARTITION_ROWS = 64

# Task-local types: events as one array per column, and the total weight and minimum rank per probe.
_EventArrays = dict[str, np.ndarray]
_WeightsAndRanks = tuple[np.ndarray, np.ndarray]

_NO_RANK = np.iinfo(np.int64).max

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def aggregate_stronger_predecessors(
    events: DataFrame,
    radius_km: float,
    window: timedelta,
    dense_cell_rows: int = DENSE_CELL_ROWS,
    tile_rows: int = TILE_ROWS,
    asking: DataFrame | None = None,
) -> DataFrame:
    """For each event with stronger earlier neighbours, return their total ``weight`` and minimum ``rank``.

    Events have a ``point``, a ``strength``, an integer ``weight``, and a ``rank`` that is lower for
    stronger events. They must be unique on ``EVENT_KEYS`` and are read several times. ``asking``
    optionally supplies distinct points and strengths to query instead of the events' own.
    """
    candidates = events.withColumnsRenamed(
        {"point": "other", "strength": "other_strength"}
    )
    probes, targets = assign_grid_cells(
        (asking or events).select("point", "strength"), candidates, radius_km, window
    )
    dense_cells = materialize(
        targets.groupBy(*GRID_KEYS).count().filter(col("count") > dense_cell_rows)
    )
    dense_lookup = broadcast_if_small(dense_cells)

    matches = (
        probes.join(targets.join(dense_lookup, GRID_KEYS, "left_anti"), GRID_KEYS)
        .filter(
            is_earlier_neighbour(radius_km, window)
            & (col("other_strength") > col("strength"))
        )
        .select("point.*", "strength", "weight", "rank")
    )
    if not dense_cells.isEmpty():
        dense_sides = (
            df.join(dense_lookup, GRID_KEYS, "left_semi") for df in (probes, targets)
        )
        matches = matches.unionByName(
            _count_in_dense_cells(*dense_sides, radius_km, window, tile_rows)
        )
    return matches.groupBy(*EVENT_KEYS).agg(
        F.sum("weight").alias("weight"), F.min("rank").alias("rank")
    )


def _count_in_dense_cells(
    probes: DataFrame,
    targets: DataFrame,
    radius_km: float,
    window: timedelta,
    tile_rows: int,
) -> DataFrame:
    max_chord_sq = chord_length(radius_km) ** 2
    window_micros = to_micros(window)

    def count_tile(asking: pa.Table, events: pa.Table) -> pa.Table:
        weight, rank = _count(
            _to_numpy_columns(asking),
            _to_numpy_columns(events.sort_by("t")),
            max_chord_sq,
            window_micros,
        )
        result = pa.table(
            {name: asking[name] for name in EVENT_KEYS}
            | {"weight": weight, "rank": rank}
        )
        return result.filter(weight > 0)

    probes, targets = split_cells_into_boxes(
        probes, targets, radius_km, window, tile_rows * 3 // 4
    )
    probes = probes.select("_box", "point.*", "strength")
    targets = targets.select(
        "_box", "other.*", col("other_strength").alias("strength"), "weight", "rank"
    )
    tiles = assign_tiles(probes, targets, ["_box"], tile_rows)
    left, right = (side.groupBy("_box", *TILE_KEYS) for side in tiles)
    schema = "x double, y double, z double, t bigint, strength double, weight bigint, rank bigint"
    return left.cogroup(right).applyInArrow(count_tile, schema)


def _to_numpy_columns(table: pa.Table) -> _EventArrays:
    return {
        name: table[name].to_numpy()
        for name in table.column_names
        if not name.startswith("_")
    }


def _count(
    probes: _EventArrays, events: _EventArrays, max_chord_sq: float, window_micros: int
) -> _WeightsAndRanks:
    """Return each probe's total predecessor weight and minimum rank. ``events`` must be sorted by time."""
    weights, ranks = _init_weights_and_ranks(probes)
    stack = [(np.arange(len(weights)), events)] if len(events["t"]) else []
    while stack:
        probe_idx, partition = stack.pop()
        # Minimum and maximum squared distances from each probe to the partition's bounding box.
        min_dist_sq = max_dist_sq = 0
        for axis in AXES:
            below = partition[axis].min() - probes[axis][probe_idx]
            above = probes[axis][probe_idx] - partition[axis].max()
            min_dist_sq += np.maximum(below, above).clip(0) ** 2
            max_dist_sq += np.minimum(below, above) ** 2
        full_overlap = probe_idx[max_dist_sq <= max_chord_sq]
        partial_overlap = probe_idx[
            (min_dist_sq <= max_chord_sq) & (max_dist_sq > max_chord_sq)
        ]

        results = [
            (
                full_overlap,
                _count_by_ranges(_take(probes, full_overlap), partition, window_micros),
            )
        ]
        if len(partition["t"]) <= _MIN_PARTITION_ROWS:
            results.append(
                (
                    partial_overlap,
                    _count_pairwise(
                        _take(probes, partial_overlap),
                        partition,
                        max_chord_sq,
                        window_micros,
                    ),
                )
            )
        elif len(partial_overlap):
            split_coords = max((partition[axis] for axis in AXES), key=np.ptp)
            halves = np.array_split(np.argsort(split_coords), 2)
            stack += [
                (partial_overlap, _take(partition, np.sort(half))) for half in halves
            ]
        for indices, (weight, rank) in results:
            weights[indices] += weight
            ranks[indices] = np.minimum(ranks[indices], rank)
    return weights, ranks


def _init_weights_and_ranks(probes: _EventArrays) -> _WeightsAndRanks:
    return np.zeros_like(probes["t"]), np.full_like(probes["t"], _NO_RANK)


def _take(events: _EventArrays, indices: np.ndarray) -> _EventArrays:
    return {name: values[indices] for name, values in events.items()}


def _count_pairwise(
    probes: _EventArrays,
    partition: _EventArrays,
    max_chord_sq: float,
    window_micros: int,
) -> _WeightsAndRanks:
    weights, ranks = _init_weights_and_ranks(probes)
    for event in (_take(partition, index) for index in range(len(partition["t"]))):
        delay = probes["t"] - event["t"]
        in_radius = (
            sum((probes[axis] - event[axis]) ** 2 for axis in AXES) <= max_chord_sq
        )
        is_match = (
            in_radius
            & (delay > 0)
            & (delay <= window_micros)
            & (probes["strength"] < event["strength"])
        )
        weights += is_match * event["weight"]
        ranks = np.minimum(ranks, np.where(is_match, event["rank"], _NO_RANK))
    return weights, ranks


def _count_by_ranges(
    probes: _EventArrays, partition: _EventArrays, window_micros: int
) -> _WeightsAndRanks:
    """Count stronger predecessors in a partition that lies entirely within each probe's radius.

    Each probe's time window is a range of events, which decomposes into at most two blocks each of
    1, 2, 4, ... events. Every block is sorted by strength, so a binary search finds its stronger events.
    """
    weights, ranks = _init_weights_and_ranks(probes)
    lower, upper = np.searchsorted(
        partition["t"], [probes["t"] - window_micros, probes["t"]]
    )
    size = len(partition["t"])
    strengths = np.sort(partition["strength"])
    strength_idx = np.searchsorted(strengths, partition["strength"])
    first_stronger_idx = np.searchsorted(strengths, probes["strength"], side="right")

    width = 1
    while (is_active := lower < upper).any():
        keys = np.arange(size) // width * size + strength_idx
        order = np.argsort(keys)
        prefix_sums = np.append(0, np.cumsum(partition["weight"][order]))
        min_ranks = np.minimum.reduceat(partition["rank"], np.arange(0, size, width))
        for bound, blocks in ((lower, lower), (upper, upper - 1)):
            probe_idx = np.flatnonzero(is_active & (bound % 2 == 1))
            block = blocks[probe_idx]
            start = np.searchsorted(
                keys[order], block * size + first_stronger_idx[probe_idx]
            )
            weights[probe_idx] += (
                prefix_sums[np.minimum((block + 1) * width, size)] - prefix_sums[start]
            )
            ranks[probe_idx] = np.minimum(ranks[probe_idx], min_ranks[block])
        lower = (lower + 1) // 2
        upper = upper // 2
        width = width * 2
    return weights, ranks
