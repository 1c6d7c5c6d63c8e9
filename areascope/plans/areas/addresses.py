"""Geocoding and venue profiles for user address lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.operators.geocoding import best_entries, resolve
from areascope.operators.mixes import category_totals
from areascope.operators.spatial import (
    POSITION_COLUMNS,
    join_to_places,
    sums_per_position,
)
from areascope.plans.venues.catalogue import load_venue_points
from areascope.runtime import materialize
from areascope.sources.responses import SEARCH_RADIUS_M
from areascope.sources.tables import Tables


def geocode_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each 'place, country' lookup to its best gazetteer entry and coordinates, or nulls if unmatched."""
    tables = Tables(spark, data_dir)
    lookups = tables.read_once("address_lookups", "lookup_id", "address")
    return resolve(lookups, best_entries(tables.read("gazetteer")))


def address_venue_profile(
    spark: SparkSession, data_dir: str, *, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Report the venue count, category count and most common category around each address lookup.

    Each distinct position is searched once, however many lookups or gazetteer entries resolve to it.
    """
    geocoded = materialize(geocode_lookup(spark, data_dir))
    venues = load_venue_points(Tables(spark, data_dir), "category")
    nearby_counts = sums_per_position(
        geocoded,
        venues,
        radius_m,
        "category",
        {"venue_count": F.lit(1)},
        point_id="venue_id",
    )
    profiles = category_totals(nearby_counts, POSITION_COLUMNS)
    is_resolved = F.col("entry_id").isNotNull()
    count_cols = [
        F.when(is_resolved, F.coalesce(name, F.lit(0))).alias(name)
        for name in ("venue_count", "category_count")
    ]
    enriched = join_to_places(profiles, geocoded, "lookup_id", "left")
    return enriched.select("lookup_id", "entry_id", *count_cols, "top_category")
