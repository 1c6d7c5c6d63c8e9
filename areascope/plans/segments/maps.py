"""Map markers, zones and viewports for area segments."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.functions.colors import cluster_color, rainbow_palette
from areascope.functions.geo import EARTH_RADIUS_M, distance_m
from areascope.operators.density import with_proximity_components
from areascope.operators.relational import with_group_size
from areascope.operators.skew import skew_join
from areascope.operators.spatial import AXES, POSITION_COLUMNS, locate
from areascope.plans.rents.delivered import load_profiles
from areascope.plans.segments.labels import load_labels
from areascope.plans.segments.models import DEFAULT_NUM_CLUSTERS
from areascope.plans.venues.proximity import load_area_points, load_area_positions
from areascope.runtime import materialize
from areascope.sinks.geojson import write_points
from areascope.sinks.versioned import Output
from areascope.sources.responses import SEARCH_RADIUS_M
from areascope.sources.tables import Tables

PALETTE = tuple(rainbow_palette(DEFAULT_NUM_CLUSTERS))
MARKER_RADIUS = 5
MARKER_OPACITY = 0.7
TILES_ACROSS = 3
MAX_ZOOM = 15


def cluster_marker_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    labels: DataFrame | None = None,
    palette: Sequence[str] = PALETTE,
) -> DataFrame:
    """Export one map marker per profiled area, labelled and coloured by cluster, as GeoJSON features."""
    tables = Tables(spark, data_dir)
    areas = load_profiles(tables).join(
        load_labels(tables, labels), "postal_code", "left"
    )
    return write_points(
        markers(areas, palette), Output(spark, output_dir).table("markers")
    )


def segment_zones(
    spark: SparkSession,
    data_dir: str,
    *,
    labels: DataFrame | None = None,
    reach_m: float = 2 * SEARCH_RADIUS_M,
) -> DataFrame:
    """Merge same-cluster areas whose search circles intersect into zones, each identified by its lowest postal code."""
    tables = Tables(spark, data_dir)
    areas = materialize(
        load_area_points(tables).join(load_labels(tables, labels), "postal_code")
    )
    zones = with_proximity_components(
        areas, "postal_code", reach_m, "zone_code", by=["cluster"]
    )
    return with_group_size(
        zones.select("postal_code", "cluster", "zone_code"),
        "zone_code",
        "postal_code",
        "zone_size",
    )


def city_map_views(
    spark: SparkSession,
    data_dir: str,
    *,
    tiles_across: int = TILES_ACROSS,
    max_zoom: int = MAX_ZOOM,
) -> DataFrame:
    """Compute the centre and zoom level that fit all of each city's areas in a map `tiles_across` tiles wide."""
    return map_views(
        load_area_positions(Tables(spark, data_dir), "city"), tiles_across, max_zoom
    )


def map_views(
    areas: DataFrame, tiles_across: int = TILES_ACROSS, max_zoom: int = MAX_ZOOM
) -> DataFrame:
    """Compute each city's initial viewport. The centre is correct even for cities that cross the antimeridian."""
    areas = areas.select("postal_code", "city", *POSITION_COLUMNS).dropna()
    x, y, z = map(F.sum, AXES)
    centre_cols = F.degrees(F.atan2(z, F.hypot(x, y))).alias("north"), F.degrees(
        F.atan2(y, x)
    ).alias("east")
    map_centres = materialize(locate(areas).groupBy("city").agg(*centre_cols))
    radius = F.max(distance_m(*map(F.col, [*POSITION_COLUMNS, "north", "east"])))
    parallel_length_m = F.cos(F.radians("north")) * 2 * math.pi * EARTH_RADIUS_M
    zoom_to_fit = F.floor(
        F.log2(F.try_divide(parallel_length_m * tiles_across, F.col("radius_m") * 2))
    )
    zoom = F.greatest(F.least(zoom_to_fit, F.lit(max_zoom)), F.lit(0)).cast("int")
    return (
        skew_join(areas, map_centres, ["city"], spread_by="postal_code")
        .groupBy("city", "north", "east")
        .agg(F.count("*").alias("area_count"), radius.alias("radius_m"))
        .withColumn("zoom", zoom)
        .selectExpr(
            "city",
            "area_count",
            "north AS latitude",
            "east AS longitude",
            "radius_m",
            "zoom",
        )
    )


def markers(areas: DataFrame, palette: Sequence[str], *extra_cols: str) -> DataFrame:
    """Select each area's marker position, label and style, plus `extra_cols`. Stroke and fill use the same colour."""
    return areas.select(
        "postal_code",
        "longitude",
        "latitude",
        "cluster",
        F.concat_ws(" Cluster ", "postal_code", "cluster").alias("label"),
        cluster_color(F.col("cluster"), palette).alias("color"),
        F.lit(MARKER_RADIUS).alias("radius"),
        F.lit(MARKER_OPACITY).alias("fill_opacity"),
        *extra_cols,
    )
