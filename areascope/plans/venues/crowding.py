"""Venue density analysis, independent of postal area boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.functions.geo import MERCATOR_MAX_LATITUDE, tile_x, tile_y
from areascope.operators.density import density_clusters
from areascope.operators.mixes import category_totals
from areascope.plans.venues.catalogue import (
    VENUE_POINT_COLUMNS,
    load_venue_points,
    load_venues,
)
from areascope.sinks.versioned import Output
from areascope.sources.tables import Tables


def venue_hotspots(
    spark: SparkSession, data_dir: str, *, reach_m: float = 100, min_venues: int = 10
) -> DataFrame:
    """Find venue hotspots with density-based clustering (DBSCAN), as a measure of location appeal.

    A 'core' venue has at least `min_venues` within `reach_m`. Connected core venues form a hotspot, identified by
    its minimum core id. Other venues are 'border' if within `reach_m` of a core venue, and 'noise' otherwise.
    """
    venues = load_venue_points(Tables(spark, data_dir))
    return density_clusters(venues, "venue_id", reach_m, min_venues).withColumnRenamed(
        "cluster", "hotspot_id"
    )


def venue_map_tiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_zoom: int = 11,
    max_zoom: int = 15,
) -> DataFrame:
    """Write venue counts per web map tile, partitioned by zoom, for maps with too many points for markers.

    Venues are counted once at `max_zoom`, and those counts are rolled up to the lower zoom levels.
    """
    if not 0 <= min_zoom <= max_zoom <= 30:
        raise ValueError("Zoom levels must be in order and from 0 to 30.")
    latitude, longitude = map(F.col, VENUE_POINT_COLUMNS)
    counts = (
        load_venues(Tables(spark, data_dir), "category", *VENUE_POINT_COLUMNS)
        .filter(
            latitude.between(-MERCATOR_MAX_LATITUDE, MERCATOR_MAX_LATITUDE)
            & longitude.between(-180, 180)
        )
        .groupBy(
            tile_x(longitude, max_zoom).alias("x"),
            tile_y(latitude, max_zoom).alias("y"),
            "category",
        )
        .agg(F.count("*").alias("venue_count"))
        .withColumn("zoom", F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom))))
        .selectExpr(
            "*", *[f"{axis} >> ({max_zoom} - zoom) AS tile_{axis}" for axis in "xy"]
        )
    )
    tiles = category_totals(counts, ["zoom", "tile_x", "tile_y"]).drop("category_count")
    return Output(spark, output_dir).write("venue_tiles", tiles, partition_by=["zoom"])
