"""Nearest-neighbour search for areas with a similar venue mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.operators.neighbours import (
    MIN_ORDERINGS,
    find_approximate_nearest_mixes,
    find_nearest_mixes,
)
from areascope.operators.skew import skew_join
from areascope.plans.rents.reported import RENT_TOLERANCE, load_area_rents
from areascope.plans.venues.features import load_city_mixes, load_mixes
from areascope.runtime import materialize
from areascope.sources.tables import Tables


def similar_areas(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 5,
    area_mixes: DataFrame | None = None,
) -> DataFrame:
    """Find each area's `count` exact nearest neighbours by venue mix within its city."""
    mixes = load_city_mixes(Tables(spark, data_dir), stored=area_mixes)
    return find_nearest_mixes(materialize(mixes), "postal_code", "city", count)


def approx_similar_areas(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 5,
    min_orderings: int = MIN_ORDERINGS,
    area_mixes: DataFrame | None = None,
) -> DataFrame:
    """Find each area's `count` approximate nearest neighbours by venue mix across all cities, in near-linear time.

    Increasing `min_orderings` improves recall at a proportional cost.
    """
    mixes = load_mixes(Tables(spark, data_dir), stored=area_mixes)
    return find_approximate_nearest_mixes(mixes, "postal_code", count, min_orderings)


def cheaper_lookalike(
    spark: SparkSession,
    data_dir: str,
    *,
    max_rent_ratio: float = 0.9,
    area_mixes: DataFrame | None = None,
) -> DataFrame:
    """For each area, find the most similar area in the same city with at most `max_rent_ratio` times its rent."""
    tables = Tables(spark, data_dir)
    areas = materialize(
        load_city_mixes(tables, stored=area_mixes).join(
            load_area_rents(tables), "postal_code"
        )
    )
    max_rent = F.col("rent") * max_rent_ratio + RENT_TOLERANCE
    matches = materialize(
        find_nearest_mixes(
            areas, "postal_code", "city", 1, price=F.col("rent"), budget=max_rent
        )
    )
    rents = areas.select("postal_code", "rent")
    matches_with_rent = skew_join(
        matches,
        rents.toDF("other_code", "other_rent"),
        ["other_code"],
        spread_by="postal_code",
    )
    return rents.join(matches_with_rent, "postal_code", "left").select(
        *rents.columns, "other_code", "other_rent", "mix_distance"
    )
