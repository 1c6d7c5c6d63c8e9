"""Compare the grid operators with brute-force results near the poles, at the antimeridian and in dense areas."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from areascope.operators import density, skew
from areascope.operators.spatial import locate, join_within_radius
from areascope.runtime import materialize
from tests.support import METRES_PER_DEGREE, haversine, find_connected_components, rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

EDGE_CASE_COORDINATES = [
    (0, 0),
    (0, 180),
    (-50, -180),
    (78, 15),
    (90, 0),
    (-90, 0),
    (48, 11),
]


def scatter(
    seed: int, count: int, stddev_m: float, centres=EDGE_CASE_COORDINATES
) -> np.ndarray:
    """Generate `count` random points around each centre, plus two exact copies of the centre."""
    rng = np.random.default_rng(seed)
    latitude, longitude = np.radians(np.repeat(centres, count, axis=0)).T
    cos_lat = np.cos(latitude)
    unit_vectors = np.column_stack(
        [cos_lat * np.cos(longitude), cos_lat * np.sin(longitude), np.sin(latitude)]
    )
    x, y, z = (
        unit_vectors
        + rng.normal(0, math.radians(stddev_m / METRES_PER_DEGREE), unit_vectors.shape)
    ).T
    samples = np.degrees(
        np.column_stack([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
    )
    return rng.permutation(np.vstack([samples, centres, centres]))


def make_points_df(spark, points: np.ndarray, id_col: str):
    invalid_rows = [
        (-1, math.nan, 0.0),
        (-2, 0.0, None),
        (-3, 90.1, 0.0),
        (-4, 0.0, math.inf),
    ]
    valid_rows = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
    df = spark.createDataFrame(
        valid_rows + invalid_rows, f"{id_col} bigint, latitude double, longitude double"
    )
    return materialize(locate(df))


@pytest.mark.parametrize("radius_m", [1, 500, 3_000_000, 30_000_000])
def test_join_within_radius_matches_brute_force(spark, monkeypatch, radius_m):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 20)
    centres = scatter(1, 8, 600)
    points = scatter(2, 60, 600)
    distances = haversine(centres, points)
    pairs = join_within_radius(
        make_points_df(spark, centres, "centre"),
        make_points_df(spark, points, "point"),
        radius_m,
        point_id="point",
    )
    actual = rows(pairs, "centre", "point", "distance_m")
    assert [list(row[:2]) for row in actual] == np.argwhere(
        distances <= radius_m
    ).tolist()
    assert [row[2] for row in actual] == pytest.approx(
        distances[distances <= radius_m], rel=1e-7, abs=1e-6
    )


@pytest.mark.parametrize("witnesses", [density.WITNESSES, 2])
def test_density_clusters(spark, monkeypatch, witnesses):
    monkeypatch.setattr(density, "WITNESSES", witnesses)
    points = np.vstack(
        [scatter(8, 150, 220), scatter(9, 400, 15, [(48, 11.004)]), [(10.0, 10.0)] * 70]
    )
    adjacency = haversine(points, points) <= 100
    is_core = adjacency.sum(axis=1) >= 10
    core_labels = find_connected_components(
        np.flatnonzero(is_core), np.argwhere(adjacency & is_core & is_core[:, None])
    )
    expected = []
    for point in range(len(points)):
        min_label = min(
            (
                core_labels[neighbour]
                for neighbour in np.flatnonzero(adjacency[point] & is_core)
            ),
            default=None,
        )
        expected.append(
            (
                point,
                (
                    "core"
                    if is_core[point]
                    else "noise" if min_label is None else "border"
                ),
                min_label,
            )
        )
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert (
        rows(
            density.density_clusters(
                make_points_df(spark, points, "point"), "point", 100, 10
            )
        )
        == expected
    )


def test_single_pair_within_radius_merges_dense_clusters(spark):
    """Witness points cannot distinguish the two cluster pairs; only the last points differ, by two centimetres."""
    base_offsets = np.random.default_rng(10).uniform(0, 3, 300)
    offsets_m = [
        np.concatenate([base_offsets, base_offsets + 110, [5, 5 + gap]])
        for gap in (99.99, 100.01)
    ]
    points = np.array(
        [
            (north_m / METRES_PER_DEGREE, 20.0 * pair)
            for pair in (0, 1)
            for north_m in offsets_m[pair]
        ]
    )
    components = density.with_proximity_components(
        make_points_df(spark, points, "point"), "point", 100, "chain"
    )
    assert rows(components.groupBy("chain").count()) == [
        (0, 602),
        (602, 301),
        (902, 301),
    ]


def test_proximity_components_respect_grouping_columns(spark, monkeypatch):
    monkeypatch.setattr(density, "WITNESSES", 2)
    points = scatter(11, 120, 110)
    kinds = np.arange(len(points)) % 2
    edges = np.argwhere((haversine(points, points) <= 50) & (kinds == kinds[:, None]))
    df = make_points_df(spark, points, "point").selectExpr("*", "point % 2 AS kind")
    components = density.with_proximity_components(
        df, "point", 50, "chain", by=["kind"]
    )
    assert dict(rows(components, "point", "chain")) == find_connected_components(
        range(len(points)), edges
    )


def test_dense_grid_cell_is_split_across_partitions(spark):
    def make_dense_points(count: int, id_col: str):
        df = spark.range(count).selectExpr(
            f"id AS {id_col}", "48 + id % 97 * 1e-6 AS latitude", "11D AS longitude"
        )
        return materialize(locate(df))

    pairs = join_within_radius(
        make_dense_points(3000, "centre"),
        make_dense_points(40_000, "point"),
        500,
        point_id="point",
    )
    partition_sizes = [
        count for _, count in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 * 40_000 and max(partition_sizes) < 0.5 * sum(
        partition_sizes
    )
