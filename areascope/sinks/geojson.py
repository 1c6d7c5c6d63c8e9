"""Sink for point layers as newline-delimited GeoJSON, which tasks can write in parallel and map tools can stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascope.sinks.versioned import VersionedTable


def write_points(points: DataFrame, table: VersionedTable) -> DataFrame:
    """Write one GeoJSON Feature per row and return the rows read back from the output.

    `longitude` and `latitude` form the Point geometry; all other columns become properties.
    """
    properties = [
        column for column in points.columns if column not in ("longitude", "latitude")
    ]
    features = points.select(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("Point").alias("type"),
            F.array("longitude", "latitude").alias("coordinates"),
        ).alias("geometry"),
        F.struct(*properties).alias("properties"),
    )
    path = table.publish(features.write.option("ignoreNullFields", False).json)
    written = points.sparkSession.read.schema(features.schema).json(path)
    coordinates = F.col("geometry.coordinates")
    flattened = written.select(
        "properties.*",
        coordinates[0].alias("longitude"),
        coordinates[1].alias("latitude"),
    )
    return flattened.select(*points.columns)
