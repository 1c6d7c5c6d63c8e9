"""Exact density clustering without enumerating point pairs in dense regions.

Space is divided into cubes small enough that all points in a cube are neighbours (Gan and Tao, "DBSCAN Revisited",
2015). Two nearby cubes are then connected if any pair of their points is within the radius. A few sample points
(witnesses) per cube resolve nearly every case; the remaining cube pairs are subdivided until they are resolved.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from areascope.functions.geo import chord_m
from areascope.operators.components import connected_components
from areascope.operators.ranking import top_per_group
from areascope.operators.skew import skew_join
from areascope.operators.spatial import (
    AXES,
    cell,
    min_cell_size,
    join_within_radius,
    with_covering_cells,
)
from areascope.runtime import materialize

WITNESSES = 32
_SPLIT_BITS = 2
# With cells this many times as wide as the radius, a point's neighbourhood overlaps fewer than 1.5 cells on average.
_SCREEN_RATIO = 8
# Precision limit for Earth-scale coordinates.
_RESOLUTION_M = 1e-8


def density_clusters(
    points: DataFrame, point_id: str, radius_m: float, min_points: int
) -> DataFrame:
    """Run DBSCAN on points with coordinates and return the `role` and `cluster` of each `point_id`.

    A point is 'core' if at least `min_points`, itself included, lie within `radius_m`. Connected core points
    form a cluster, labelled with its lowest core ID. Any other point within the radius of a core point is 'border'
    and takes the lowest such cluster. The rest are 'noise', with a null cluster.
    """
    binned = points.select(
        point_id, *AXES, _cube_key(_clique_side(radius_m)).alias("cube")
    )
    dense_cubes = materialize(
        binned.groupBy("cube")
        .count()
        .withColumn("core", F.col("count") >= min_points)
        .filter("core")
    )
    flagged = skew_join(
        binned, dense_cubes, ["cube"], "left", spread_by=point_id, size="count"
    )
    flagged = materialize(flagged.drop("cube", "count"))

    def group_neighbours(centres: DataFrame, others: DataFrame) -> GroupedData:
        others = others.withColumnRenamed(point_id, "other")
        return join_within_radius(
            centres, others, radius_m, point_id="other", min_cell_m=4 * radius_m
        ).groupBy(point_id)

    # Enumerate neighbours only for points in sparse cubes; few of these can lie near any one point.
    sparse = flagged.filter("core IS NULL").drop("core")
    neighbour_counts = materialize(
        sparse.join(group_neighbours(sparse, flagged).count(), point_id)
    )
    is_core = F.col("count") >= min_points
    cores = (
        flagged.filter("core")
        .drop("core")
        .unionByName(neighbour_counts.filter(is_core).drop("count"))
    )
    cores = materialize(with_proximity_components(cores, point_id, radius_m, "cluster"))

    non_core = neighbour_counts.filter(~is_core)
    border_labels = group_neighbours(non_core.filter("count > 1"), cores).agg(
        F.min("cluster").alias("cluster")
    )
    role = F.when(F.col("cluster").isNull(), "noise").otherwise("border")
    return cores.select(point_id, F.lit("core").alias("role"), "cluster").unionByName(
        non_core.join(border_labels, point_id, "left").select(
            point_id, role.alias("role"), "cluster"
        )
    )


def with_proximity_components(
    points: DataFrame, point_id: str, radius_m: float, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add column `name` with the lowest ID reachable from each point in hops of at most `radius_m`.

    Only points with equal `by` keys are linked. `points` needs coordinates and is read repeatedly, so materialise it.
    """
    side, keys = _clique_side(radius_m), [*by, "cube"]
    points = points.withColumn("cube", _cube_key(side))
    cubes = materialize(
        _summarize_cubes(points, by, point_id, side).withColumnRenamed(point_id, "node")
    )
    edges = _filter_witnessed_pairs(
        _join_nearby_cubes(cubes, cubes, by, radius_m).filter("src < dst"),
        side,
        radius_m,
    )
    components = connected_components(edges, "vicinity")

    # Witnesses can miss an edge to a dense cube, which matters only if no other path connects the two cubes.
    incomplete_cubes = cubes.filter("NOT summary.complete")
    if not incomplete_cubes.isEmpty():
        unconnected = materialize(
            _filter_unconnected_pairs(
                _join_nearby_cubes(incomplete_cubes, cubes, by, radius_m), components
            )
        )
        undecided = _filter_undecided_pairs(unconnected, side, radius_m)
        if not undecided.isEmpty():
            nodes = undecided.select(F.explode(F.array("src", "dst")).alias("node"))
            undecided_cubes = cubes.join(nodes, "node", "left_semi").select(
                *keys, "node"
            )
            members = skew_join(points, undecided_cubes, keys, spread_by=point_id)
            distinct_points = materialize(
                members.groupBy("node", *AXES).agg(F.min(point_id).alias("spot"))
            )
            missed_edges = _resolve_undecided_pairs(
                undecided, distinct_points, side, radius_m
            )
            components = connected_components(
                components.toDF("src", "dst").unionByName(missed_edges), "dst"
            )

    non_singletons = cubes.join(components, "node", "left").filter(
        "component IS NOT NULL OR size(summary.witnesses) > 1"
    )
    cube_labels = non_singletons.select(
        *keys, F.coalesce("component", "node").alias(name)
    )
    labelled = skew_join(points, cube_labels, keys, "left", spread_by=point_id)
    return labelled.withColumn(name, F.coalesce(name, point_id)).drop("cube")


def filter_linkable_points(
    points: DataFrame, point_id: str, radius_m: float, by: Sequence[str] = ()
) -> DataFrame:
    """Prefilter points with coordinates, dropping those that cannot have a neighbour with equal `by` within `radius_m`.

    Each point is counted in every coarse cell its neighbourhood overlaps, so a point that is alone in its own cell is
    isolated. Counts are keyed by hash; a collision can only keep an extra point.
    """
    chord = _chord_length(radius_m)
    side = min_cell_size(_SCREEN_RATIO * chord)
    covering_cells = with_covering_cells(points, chord, side, "_cell").select(
        F.xxhash64(*by, "_cell").alias("_home")
    )
    shared_cells = materialize(
        covering_cells.groupBy("_home")
        .agg(F.count("*").alias("_near"))
        .filter("_near > 1")
    )
    binned = points.withColumn("_home", F.xxhash64(*by, cell(side)))
    return skew_join(
        binned, shared_cells, ["_home"], spread_by=point_id, size="_near"
    ).drop("_home", "_near")


def _chord_length(radius_m: float) -> float:
    if not radius_m >= 0.001:
        raise ValueError("The reach must be at least a millimetre.")
    return chord_m(radius_m)


def _clique_side(radius_m: float) -> float:
    return _chord_length(radius_m) / math.sqrt(3) - _RESOLUTION_M


def _cube_key(side: float) -> Column:
    return F.expr(
        "struct("
        + ", ".join(f"floor({axis} * {1 / side!r}D) AS {axis}" for axis in AXES)
        + ")"
    )


def _summarize_cubes(
    points: DataFrame, by: Sequence[str], point_id: str, side: float
) -> DataFrame:
    """Return each `cube` with its lowest ID and a `summary` of its witnesses and whether they cover all its points."""
    witnesses = top_per_group(
        points.select(*by, "cube", point_id, *AXES),
        [*by, "cube"],
        [point_id],
        WITNESSES,
    )
    is_complete = (F.count("*") < WITNESSES) | F.lit(side < _RESOLUTION_M)
    summary = F.struct(
        "cube",
        F.collect_list(F.struct(*AXES)).alias("witnesses"),
        is_complete.alias("complete"),
    )
    return witnesses.groupBy(*by, "cube").agg(
        F.min(point_id).alias(point_id), summary.alias("summary")
    )


def _join_nearby_cubes(
    cubes: DataFrame, other_cubes: DataFrame, by: Sequence[str], radius_m: float
) -> DataFrame:
    """Return cube pairs within the radius of each other, with nodes `src` and `dst` and summaries `a` and `b`."""
    side = _clique_side(radius_m)
    centre = [f"(cube.{axis} + 0.5D) * {side!r}D AS {axis}" for axis in AXES]
    left = cubes.selectExpr(*by, *centre, "node AS src", "summary AS a")
    right = other_cubes.selectExpr(*by, *centre, "node AS dst", "summary AS b")
    # Each point is within half the radius of its cube's centre. A cell holds few cubes, so the join is not skewed.
    pairs = join_within_radius(
        left, right, 2.1 * radius_m, point_id=None, by=by, min_cell_m=12 * radius_m
    )
    return pairs.filter(_cubes_within_radius(side, radius_m))


def _filter_witnessed_pairs(
    pairs: DataFrame, side: float, radius_m: float
) -> DataFrame:
    """Return the cube pairs that have two witnesses within the radius, with a `vicinity` locality key."""
    return (
        pairs.withColumn("p", F.explode("a.witnesses"))
        .filter(_point_within_radius("b", side, radius_m))
        .withColumn("q", F.explode("b.witnesses"))
        .filter(
            _norm_at_most_sql(
                chord_m(radius_m), [f"p.{axis} - q.{axis}" for axis in AXES]
            )
        )
        .selectExpr(
            "src",
            "dst",
            "xxhash64(a.cube.x >> 10, a.cube.y >> 10, a.cube.z >> 10) AS vicinity",
        )
        .distinct()
    )


def _filter_undecided_pairs(
    pairs: DataFrame, side: float, radius_m: float
) -> DataFrame:
    """Given pairs that no witnesses connect, keep those that other points could still connect."""
    for this, other in ("ab", "ba"):
        has_nearby_witness = f"exists({this}.witnesses, p -> {_point_within_radius(other, side, radius_m)})"
        pairs = pairs.filter(
            f"NOT {this}.complete OR NOT {other}.complete AND {has_nearby_witness}"
        )
    return pairs.selectExpr("src", "dst", "a.cube AS cube_a", "b.cube AS cube_b")


def _filter_unconnected_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the pairs whose endpoints are in different components."""
    for endpoint in ("src", "dst"):
        pairs = pairs.join(
            components.toDF(endpoint, f"{endpoint}_root"), endpoint, "left"
        )
    return pairs.filter("coalesce(src_root, src) != coalesce(dst_root, dst)")


def _resolve_undecided_pairs(
    undecided: DataFrame, distinct_points: DataFrame, side: float, radius_m: float
) -> DataFrame:
    """Repeatedly subdivide the undecided cube pairs and return those that are connected."""
    edges = undecided.select("src", "dst").limit(0)
    parent_cube = F.struct(
        *[F.shiftright(f"cube.{axis}", _SPLIT_BITS).alias(axis) for axis in AXES]
    )
    while not undecided.isEmpty():
        side /= 2**_SPLIT_BITS
        summaries = _summarize_cubes(
            distinct_points.withColumn("cube", _cube_key(side)), ["node"], "spot", side
        )
        subcubes = materialize(summaries.select("node", parent_cube, "summary"))
        pairs = (
            undecided.join(subcubes.toDF("src", "cube_a", "a"), ["src", "cube_a"])
            .join(subcubes.toDF("dst", "cube_b", "b"), ["dst", "cube_b"])
            .filter(_cubes_within_radius(side, radius_m))
        )
        new_edges = materialize(
            _filter_witnessed_pairs(pairs, side, radius_m).drop("vicinity")
        )
        undecided = materialize(
            _filter_undecided_pairs(
                pairs.join(new_edges, ["src", "dst"], "left_anti"), side, radius_m
            )
        )
        edges = edges.unionByName(new_edges)
    return edges


def _cubes_within_radius(side: float, radius_m: float) -> str:
    gaps = [
        f"greatest(abs(a.cube.{axis} - b.cube.{axis}) - 1, 0) * {side!r}D"
        for axis in AXES
    ]
    return _norm_at_most_sql(chord_m(radius_m) + _RESOLUTION_M, gaps)


def _point_within_radius(summary: str, side: float, radius_m: float) -> str:
    """Build a SQL predicate for whether point `p` is within the radius of any part of the summary's cube."""
    offsets = [
        f"abs(p.{axis} - ({summary}.cube.{axis} + 0.5D) * {side!r}D)" for axis in AXES
    ]
    gaps = [f"greatest({offset} - {side / 2!r}D, 0D)" for offset in offsets]
    return _norm_at_most_sql(chord_m(radius_m) + _RESOLUTION_M, gaps)


def _norm_at_most_sql(length: float, components: Sequence[str]) -> str:
    return (
        " + ".join(f"({component}) * ({component})" for component in components)
        + f" <= {length**2!r}D"
    )
