"""Grid-based spatial and spatiotemporal neighbour joins and clustering.

A *point* is a struct with a unit vector in ``x``, ``y`` and ``z`` and, where time matters, epoch
microseconds in ``t``.
"""

import math
from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
)

from perilbook.functions.sphere import AXES, chord_length, squared_chord, unit_vector
from perilbook.functions.times import to_micros, time_slot_index
from perilbook.operators.components import with_component
from perilbook.operators.keyed import materialize_lookup
from perilbook.operators.tiles import TILE_ROWS, tiled_join
from perilbook.sources.scratch import materialize

# The key of a grid cell: a spatial cube and a time slot.
GRID_KEYS = ["_cube", "_slot"]

# A cube ID is the sum of its three indexes times these strides. IDs are unique down to MIN_RADIUS_KM.
_STRIDES = (2**42, 2**21, 1)
MIN_RADIUS_KM = 0.02

# Prevents rounding errors at cube boundaries from causing missed or false matches.
_TOLERANCE_FACTOR = 1 + 1e-6


def point(latitude: Column, longitude: Column, time: Column | None = None) -> Column:
    """Build a point struct from coordinates in degrees and an optional timestamp."""
    fields = unit_vector(latitude, longitude) | (
        {} if time is None else {"t": unix_micros(time)}
    )
    return struct(*(value.alias(name) for name, value in fields.items()))


def join_within_radius(
    df: DataFrame, candidates: DataFrame, radius_km: float
) -> DataFrame:
    """Join each row to the candidates whose ``other`` point is within the radius of its ``point``.

    Candidates are replicated to their neighbouring cubes, so they should be the smaller side.
    """
    point_col = col("point")
    other_col = col("other")
    max_chord = _radius_to_chord(radius_km)
    pairs = df.withColumn("_cube", _cube_id(point_col, max_chord)).join(
        _explode_neighbour_cubes(candidates, other_col, max_chord), "_cube"
    )
    return pairs.filter(squared_chord(point_col, other_col) <= max_chord**2).drop(
        "_cube"
    )


def join_earlier_neighbours(
    df: DataFrame,
    candidates: DataFrame,
    radius_km: float,
    window: timedelta,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Like ``join_within_radius``, but only for candidates that are strictly earlier, by at most ``window``.

    Aggregate the result immediately so that the pairs are pipelined and never stored or shuffled.
    """
    probes, targets = assign_grid_cells(df, candidates, radius_km, window)
    pairs = tiled_join(
        probes,
        targets,
        GRID_KEYS,
        is_earlier_neighbour(radius_km, window),
        tile_rows=tile_rows,
    )
    return pairs.drop(*GRID_KEYS)


def assign_grid_cells(
    df: DataFrame, candidates: DataFrame, radius_km: float, window: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Add ``GRID_KEYS`` to both sides and return them as ``(probes, targets)``.

    Rows of ``df`` are replicated to each cell that may hold earlier neighbours. Candidates are
    assigned to their own cell only.
    """
    point_col = col("point")
    other_col = col("other")
    max_chord = _radius_to_chord(radius_km)
    probes = _explode_time_slots(
        _explode_neighbour_cubes(df, point_col, max_chord), point_col, window
    )
    return probes, _with_grid_keys(candidates, other_col, max_chord, window)


def split_cells_into_boxes(
    probes: DataFrame,
    targets: DataFrame,
    radius_km: float,
    window: timedelta,
    box_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Split grid cells by location, then time, into one ``_box`` per roughly ``box_rows`` targets.

    Takes the output of ``assign_grid_cells``. A probe is replicated only to the boxes that may hold an
    earlier neighbour. Most of those lie entirely within its radius, since few cross the boundary.
    """
    point_col = col("point")
    other_col = col("other")
    max_chord = _radius_to_chord(radius_km)
    fields = (*AXES, "t")
    # Successively finer cubes order the points along a space-filling curve, preserving locality.
    curve_keys = [
        _cube(other_col, max_chord * _TOLERANCE_FACTOR / 2**depth) for depth in range(8)
    ]
    partitioned = targets.repartitionByRange(
        targets.count() // max(box_rows, 1) + 1, *GRID_KEYS, *curve_keys, other_col["t"]
    )
    targets = materialize(
        partitioned.withColumn("_box", concat_ws(":", spark_partition_id(), *GRID_KEYS))
    )
    # The alias gives the probes a distinct column reference, so that the two sides can be cogrouped.
    boxes = targets.groupBy(*GRID_KEYS, col("_box").alias("_box")).agg(
        struct(*(F.min(other_col[name]).alias(name) for name in fields)).alias("low"),
        struct(*(F.max(other_col[name]).alias(name) for name in fields)).alias("high"),
    )
    low, high = col("low"), col("high")
    may_match = (low["t"] < point_col["t"]) & _boxes_within_range(
        point_col, point_col, low, high, max_chord, window
    )
    return (
        probes.join(materialize_lookup(boxes), GRID_KEYS)
        .filter(may_match)
        .drop("low", "high"),
        targets,
    )


def is_earlier_neighbour(radius_km: float, window: timedelta) -> Column:
    """Return whether ``other`` is within the radius of ``point`` and precedes it by at most ``window``."""
    point_col = col("point")
    other_col = col("other")
    return (other_col["t"] < point_col["t"]) & _linked(
        point_col, other_col, _radius_to_chord(radius_km), window
    )


def with_cluster(
    df: DataFrame, radius_km: float, window: timedelta, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add ``cluster``, which identifies the connected component of each row's ``point``.

    Two points are linked if they are within both the radius and the window. Points are bucketed into
    cells small enough that all points in a cell are linked. Components are then computed over cells,
    where one linked pair is enough for an edge. A dense swarm thus needs a few edges instead of all
    its pairs (Gan and Tao, "DBSCAN revisited", 2015).
    """
    point_col = col("point")
    max_chord = _radius_to_chord(radius_km)
    cube_size = max_chord / math.sqrt(3) / _TOLERANCE_FACTOR
    gridded = materialize(
        df.withColumn(
            "_cell",
            concat_ws(":", _cube(point_col, cube_size), _slot(point_col, window)),
        )
    )
    cell_points = gridded.select("_cell", "point")

    candidates = materialize(
        _find_candidate_cell_pairs(cell_points, cube_size, max_chord, window)
    )
    verified_edges = _find_linked_cell_pairs(
        candidates.filter(~col("proven")), cell_points, max_chord, window, tile_rows
    )
    edges = candidates.filter("proven").select("a", "b").unionByName(verified_edges)
    return (
        with_component(gridded, "_cell", edges)
        .withColumnRenamed("component", "cluster")
        .drop("_cell")
    )


def _find_candidate_cell_pairs(
    cell_points: DataFrame, cube_size: float, max_chord: float, window: timedelta
) -> DataFrame:
    """Return the cell pairs ``(a, b)`` whose bounding boxes are close enough for a link.

    ``proven`` is true if a's first point and b's last are linked, and ``low`` and ``high`` are
    the corners of b's bounding box. The grid geometry bounds the number of pairs per cell.
    """
    point_col, fields = col("point"), (*AXES, "t")
    summary = struct(
        struct(*(F.min(point_col[name]).alias(name) for name in fields)).alias("low"),
        struct(*(F.max(point_col[name]).alias(name) for name in fields)).alias("high"),
        min_by(point_col, point_col["t"]).alias("first"),
        max_by(point_col, point_col["t"]).alias("last"),
    )
    cells = cell_points.groupBy("_cell").agg(summary)
    later = col("later")
    earlier = col("earlier")
    max_corner_dist = max_chord + cube_size
    probes = _explode_neighbour_cubes(
        cells.toDF("a", "later"), later["low"], max_corner_dist
    )
    pairs = _explode_time_slots(probes, later["low"], window).join(
        _with_grid_keys(
            cells.toDF("b", "earlier"), earlier["low"], max_corner_dist, window
        ),
        GRID_KEYS,
    )
    is_canonical_pair = (col("_slot") < _slot(later["low"], window)) | (
        col("a") < col("b")
    )
    in_range = _boxes_within_range(
        later["low"], later["high"], earlier["low"], earlier["high"], max_chord, window
    )
    proven = _linked(later["first"], earlier["last"], max_chord, window)
    return pairs.filter(is_canonical_pair & in_range).select(
        "a", "b", "earlier.low", "earlier.high", proven.alias("proven")
    )


def _find_linked_cell_pairs(
    pairs: DataFrame,
    cell_points: DataFrame,
    max_chord: float,
    window: timedelta,
    tile_rows: int,
) -> DataFrame:
    """Return the cell pairs in which some point of ``a`` is linked to some point of ``b``."""
    point_col = col("point")
    distinct_points = cell_points.distinct()
    probes = distinct_points.toDF("a", "point").join(pairs, "a")
    probes_in_range = probes.filter(
        _boxes_within_range(
            point_col, point_col, col("low"), col("high"), max_chord, window
        )
    )
    matches = tiled_join(
        probes_in_range.select("a", "b", "point"),
        distinct_points.toDF("b", "other"),
        ["b"],
        _linked(point_col, col("other"), max_chord, window),
        how="left_semi",
        tile_rows=tile_rows,
    )
    return matches.select("a", "b")


def _linked(
    point_col: Column, other_col: Column, max_chord: float, window: timedelta
) -> Column:
    return (F.abs(point_col["t"] - other_col["t"]) <= to_micros(window)) & (
        squared_chord(point_col, other_col) <= max_chord**2
    )


def _boxes_within_range(
    low: Column,
    high: Column,
    other_low: Column,
    other_high: Column,
    max_chord: float,
    window: timedelta,
) -> Column:
    dx, dy, dz, dt = (
        greatest(low[name] - other_high[name], other_low[name] - high[name], lit(0))
        for name in (*AXES, "t")
    )
    return (dt <= to_micros(window)) & (dx * dx + dy * dy + dz * dz <= max_chord**2)


def _radius_to_chord(radius_km: float) -> float:
    if radius_km < MIN_RADIUS_KM:
        raise ValueError(f"the radius must be at least {MIN_RADIUS_KM} km")
    return chord_length(radius_km)


def _cube(point_col: Column, cube_size: float, shift: float = 0.0) -> Column:
    x, y, z = (
        floor(point_col[axis] / cube_size - shift) * stride
        for axis, stride in zip(AXES, _STRIDES)
    )
    return x + y + z


def _slot(point_col: Column, window: timedelta) -> Column:
    return time_slot_index(timestamp_micros(point_col["t"]), window)


def _cube_id(point_col: Column, max_chord: float) -> Column:
    """Return the ID of the cube containing a point, on a grid of cubes twice as wide as ``max_chord``."""
    return _cube(point_col, 2 * max_chord * _TOLERANCE_FACTOR)


def _with_grid_keys(
    df: DataFrame, point_col: Column, max_chord: float, window: timedelta
) -> DataFrame:
    return df.withColumns(
        {"_cube": _cube_id(point_col, max_chord), "_slot": _slot(point_col, window)}
    )


def _explode_neighbour_cubes(
    df: DataFrame, point_col: Column, max_chord: float
) -> DataFrame:
    """Replicate each row for the eight ``_cube`` values that can contain a point within ``max_chord``."""
    offsets = [
        sum(axis_offsets)
        for axis_offsets in product(*((0, stride) for stride in _STRIDES))
    ]
    with_base_cube = df.withColumn(
        "_cube", _cube(point_col, 2 * max_chord * _TOLERANCE_FACTOR, shift=0.5)
    )
    exploded = with_base_cube.withColumn("_step", explode(lit(offsets)))
    return exploded.withColumn("_cube", col("_cube") + col("_step")).drop("_step")


def _explode_time_slots(
    df: DataFrame, point_col: Column, window: timedelta
) -> DataFrame:
    """Replicate each row for its own ``_slot`` and the previous one."""
    current_slot = _slot(point_col, window)
    return df.withColumn("_slot", explode(array(current_slot - 1, current_slot)))
