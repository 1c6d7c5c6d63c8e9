"""Spherical distance joins, implemented as equi-joins on a grid.

Points are converted to Earth-centred x, y and z coordinates and bucketed into cubic cells. A search circle then
spans at most two cells along each axis, even at the poles and across the antimeridian, and candidate pairs can
be filtered without trigonometry.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.functions.geo import arc_m, to_cartesian, chord_m, is_valid_point
from areascope.operators.relational import cross_join_values
from areascope.operators.skew import skew_join_with_exact_counts, skew_join
from areascope.runtime import shuffle_partitions

POSITION_COLUMNS = ("latitude", "longitude")
AXES = ("x", "y", "z")
POSITIONS_PER_TASK = 2000

# A cell's three indices are packed into one 64-bit key, which requires cells of at least this size.
MIN_CELL_M = 8.0
_STRIDES = (2**42, 2**21, 1)
_CORNERS = [sum(offsets) for offsets in product(*[(0, stride) for stride in _STRIDES])]
# Tolerance well above the floating-point error of a coordinate.
_MARGIN_M = 1e-6


def locate(
    df: DataFrame, latitude_col: str = "latitude", longitude_col: str = "longitude"
) -> DataFrame:
    """Keep rows with valid coordinates and replace latitude and longitude with Cartesian `x`, `y` and `z`."""
    point = F.col(latitude_col), F.col(longitude_col)
    return (
        df.filter(is_valid_point(*point))
        .withColumns(to_cartesian(*point))
        .drop(latitude_col, longitude_col)
    )


def join_within_radius(
    centres: DataFrame,
    points: DataFrame,
    radius_m: float,
    *,
    point_id: str | None,
    by: Sequence[str] = (),
    min_cell_m: float = MIN_CELL_M,
    tasks: int | None = None,
) -> DataFrame:
    """Join centres to the points within `radius_m` that match on `by`. Both need the coordinates from `locate`.

    The result has the remaining columns of both sides plus `distance_m`. Each point maps to one cell and each
    centre to at most eight, so pass the larger table as `points`. Hot cells, measured by point count times centre
    count, are salted by `point_id`, which may be None if the points cannot be skewed.

    With `point_id` set, `tasks` can fix the partition count. The result then keeps the keys `_cell` and `_piece`.
    """
    if not radius_m >= 0:
        raise ValueError("The radius must be zero or more.")
    chord = chord_m(radius_m)
    cell_size = max(min_cell_size(chord), min_cell_m)

    point_cells = points.withColumn("_cell", cell(cell_size))
    centre_cells = with_covering_cells(
        centres, chord, cell_size, "_cell"
    ).withColumnsRenamed(prefixed_axes("_centre_"))
    join_keys = ["_cell", *by]
    if point_id is None:
        candidates = point_cells.join(centre_cells, join_keys)
    else:
        candidates = skew_join_with_exact_counts(
            point_cells, centre_cells, join_keys, spread_by=point_id, tasks=tasks
        )
    squared_distance = squared_chord("", "_centre_")
    pairs = candidates.filter(squared_distance <= chord**2).withColumn(
        "distance_m", arc_m(squared_distance)
    )
    pairs = pairs.drop(*AXES, *prefixed_axes("_centre_").values())
    return pairs if tasks else pairs.drop("_cell")


def pairs_per_position(
    places: DataFrame,
    points: DataFrame,
    radius_m: float,
    *,
    point_id: str,
    tasks: int | None = None,
) -> DataFrame:
    """Run `join_within_radius` around each distinct position in `places`, keyed by `POSITION_COLUMNS`.

    Many places can share a position, such as a city centre, which would multiply the pairs. Aggregate the pairs
    per position first, then join the result back to the places with `join_to_places`.
    """
    positions = places.selectExpr(
        *POSITION_COLUMNS, "latitude AS _north", "longitude AS _east"
    ).distinct()
    return join_within_radius(
        locate(positions, "_north", "_east"),
        points,
        radius_m,
        point_id=point_id,
        tasks=tasks,
    )


def sums_per_position(
    places: DataFrame,
    points: DataFrame,
    radius_m: float,
    group_col: str,
    values: Mapping[str, Column],
    *,
    point_id: str,
) -> DataFrame:
    """Sum each of `values` over the output of `pairs_per_position`, grouped by `POSITION_COLUMNS` and `group_col`.

    Each task keeps aggregation state for every position and group it sees, which far exceeds its input size. The task
    count therefore scales with the number of positions rather than bytes. The result is partitioned by position.
    """
    num_positions = places.select(*POSITION_COLUMNS).distinct().count()
    num_partitions = max(
        shuffle_partitions(places.sparkSession),
        math.ceil(num_positions / POSITIONS_PER_TASK),
    )
    pairs = pairs_per_position(
        places, points, radius_m, point_id=point_id, tasks=num_partitions
    ).withColumns(dict(values))
    sum_exprs = [F.sum(name).alias(name) for name in values]
    partial_sums = pairs.groupBy("_cell", "_piece", *POSITION_COLUMNS, group_col).agg(
        *sum_exprs
    )
    return (
        partial_sums.repartition(num_partitions, *POSITION_COLUMNS)
        .groupBy(*POSITION_COLUMNS, group_col)
        .agg(*sum_exprs)
    )


def join_to_places(
    per_position: DataFrame, places: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join per-position results to places on `POSITION_COLUMNS`. A left join keeps one row per unmatched place."""
    return skew_join(places, per_position, POSITION_COLUMNS, how, spread_by=key).drop(
        *POSITION_COLUMNS
    )


def cell(cell_size: float, offset: float = 0.0) -> Column:
    """Return the grid cell key for the row's position after adding `offset` along every axis."""
    terms = [
        f"floor(({axis} + {offset!r}D) * {1 / cell_size!r}D) * {stride}L"
        for axis, stride in zip(AXES, _STRIDES)
    ]
    # The key is never null. Making it non-nullable stops joins from adding a null check that repeats the trigonometry.
    return F.expr(f"coalesce({' + '.join(terms)}, 0L)")


def min_cell_size(max_distance: float) -> float:
    """Return the smallest cell size that `with_covering_cells` supports for `max_distance`."""
    return max(2 * max_distance + 4 * _MARGIN_M, MIN_CELL_M)


def with_covering_cells(
    df: DataFrame, max_distance: float, cell_size: float, output_col: str
) -> DataFrame:
    """Expand each row into one row per cell that may contain a point within straight-line `max_distance` of it."""
    min_cell = cell(cell_size, -max_distance - _MARGIN_M)
    max_cell = cell(cell_size, max_distance + _MARGIN_M)
    with_bounds = df.withColumns({"_first": min_cell, "_span": max_cell - min_cell})
    corners = cross_join_values(with_bounds, "_step", _CORNERS, "bigint")
    covering_cells = corners.filter("(_step & _span) = _step").withColumn(
        output_col, F.col("_first") + F.col("_step")
    )
    return covering_cells.drop("_first", "_span", "_step")


def prefixed_axes(prefix: str) -> dict[str, str]:
    """Map the axis columns to prefixed names so that one row can hold two positions."""
    return {axis: prefix + axis for axis in AXES}


def squared_chord(prefix: str, other_prefix: str) -> Column:
    """Return the squared straight-line distance between two positions in a row, identified by column prefix."""
    deltas = [f"({prefix}{axis} - {other_prefix}{axis})" for axis in AXES]
    return F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas))
