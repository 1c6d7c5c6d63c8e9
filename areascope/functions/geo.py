"""Geometry on a spherical Earth. Coordinates are in degrees and great-circle distances are in metres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8
MERCATOR_MAX_LATITUDE = 85.05


def is_valid_point(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are in range. NaN fails because Spark orders it above every number."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z in metres, avoiding special cases at the antimeridian and poles."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_M
    return {
        "x": xy_radius * F.cos(lon_rad),
        "y": xy_radius * F.sin(lon_rad),
        "z": F.sin(lat_rad) * EARTH_RADIUS_M,
    }


def chord_m(distance_m: float) -> float:
    """Convert a great-circle distance to a chord length in metres."""
    if distance_m >= math.pi * EARTH_RADIUS_M:
        return 2 * EARTH_RADIUS_M + 1
    return 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))


def arc_m(squared_chord: Column) -> Column:
    """Convert a squared chord length to a great-circle distance in metres."""
    diameter = 2 * EARTH_RADIUS_M
    return F.asin(F.least(F.sqrt(squared_chord) / diameter, F.lit(1.0))) * diameter


def distance_m(
    latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column
) -> Column:
    """Return the great-circle distance between two points, or null if either is invalid."""
    start = to_cartesian(latitude, longitude)
    end = to_cartesian(to_latitude, to_longitude)
    both_valid = is_valid_point(latitude, longitude) & is_valid_point(
        to_latitude, to_longitude
    )
    return F.when(
        both_valid, arc_m(sum((start[axis] - end[axis]) ** 2 for axis in start))
    )


def to_millimetres(metres: Column) -> Column:
    """Round a distance to whole millimetres so that floating-point error doesn't affect rankings."""
    return F.floor(metres * 1000 + 0.5)


def tile_x(longitude: Column, zoom: int) -> Column:
    """Return the Web Mercator tile column, increasing eastward. Longitude 180 maps to the last column."""
    num_tiles = 2**zoom
    return F.least(
        F.floor((longitude + 180) / 360 * num_tiles), F.lit(num_tiles - 1)
    ).cast("int")


def tile_y(latitude: Column, zoom: int) -> Column:
    """Return the Web Mercator tile row, increasing southward."""
    return F.floor(
        (1 - F.asinh(F.tan(F.radians(latitude))) / math.pi) / 2 * 2**zoom
    ).cast("int")
