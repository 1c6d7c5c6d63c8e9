"""Jobs that assess whether an area is overpriced or underpriced given its nearby venues."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areascope.functions.values import assign_holdout_split
from areascope.operators.mixes import explode_mixes
from areascope.operators.ranking import group_medians
from areascope.operators.regression import fit_ridge, prediction
from areascope.operators.skew import skew_join
from areascope.operators.spatial import POSITION_COLUMNS, join_to_places
from areascope.plans.rents.reported import RENT_TOLERANCE, load_area_rents
from areascope.plans.segments.labels import label_mixes
from areascope.plans.venues.features import load_city_mixes, load_mixes
from areascope.plans.venues.proximity import load_area_positions, load_surroundings
from areascope.runtime import materialize
from areascope.sinks.versioned import Output
from areascope.sources.responses import SEARCH_RADIUS_M
from areascope.sources.tables import Tables

# Shares within this tolerance are treated as equal.
SHARE_TOLERANCE = 1e-9


def rent_venue_frontier(
    spark: SparkSession, data_dir: str, *, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Return the areas on each city's Pareto frontier of low rent and high venue count."""
    tables = Tables(spark, data_dir)
    venue_counts = (
        load_surroundings(tables, radius_m)
        .groupBy(*POSITION_COLUMNS)
        .agg(F.count("*").alias("venue_count"))
    )
    areas = join_to_places(
        venue_counts,
        load_area_positions(tables, "city").dropna(),
        "postal_code",
        "left",
    )
    candidates = areas.join(load_area_rents(tables), "postal_code").fillna(
        0, ["venue_count"]
    )
    return find_pareto_frontier(
        materialize(candidates.select("postal_code", "city", "rent", "venue_count"))
    )


def area_rent_vs_segment(
    spark: SparkSession, data_dir: str, *, labels: DataFrame | None = None
) -> DataFrame:
    """Compare each area's rent with the exact median for areas in the same city and cluster."""
    tables = Tables(spark, data_dir)
    peer_keys = ["city", "cluster"]
    labelled = label_mixes(load_city_mixes(tables), tables, labels).select(
        "postal_code", *peer_keys
    )
    areas = materialize(labelled.join(load_area_rents(tables), "postal_code"))
    medians = group_medians(areas, peer_keys, "rent", "postal_code")
    return skew_join(areas, medians, peer_keys, spread_by="postal_code").selectExpr(
        *areas.columns,
        "size AS peer_count",
        "median AS peer_median",
        "try_divide(rent, median) AS rent_ratio"
    )


def category_rent_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between each category's share and area rent.

    Areas without a category have an implicit share of 0. Their contribution is derived from the totals, so the
    sparse mixes are never densified.
    """
    tables = Tables(spark, data_dir)
    areas = materialize(load_mixes(tables).join(load_area_rents(tables), "postal_code"))
    rent_stats = areas.agg(
        F.count("*"), F.avg("rent"), F.var_pop("rent"), F.max("rent") - F.min("rent")
    ).first()
    total_areas, mean_rent, rent_variance, rent_range = map(F.lit, rent_stats)

    area_count = F.count("*")
    cross_product_sum = F.sum(F.col("share") * (F.col("rent") - mean_rent))
    share_sum_of_squares = area_count * (
        F.var_pop("share") + F.avg("share") ** 2 * (1 - area_count / total_areas)
    )
    share_range = F.max("share") - F.when(
        area_count == total_areas, F.min("share")
    ).otherwise(0.0)
    both_vary = (share_range > SHARE_TOLERANCE) & (rent_range > RENT_TOLERANCE)
    by_category = explode_mixes(areas, "rent").groupBy("category")
    return by_category.agg(
        area_count.alias("area_count"),
        F.avg("rent").alias("mean_rent"),
        F.when(
            both_vary,
            cross_product_sum
            / F.sqrt(share_sum_of_squares * rent_variance * total_areas),
        ).alias("correlation"),
    )


def rent_from_venues(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression of rent on venue mix to estimate missing rents and identify underpriced areas.

    A fifth of the areas with a known rent are held out from training for evaluation, with `role` set to 'test'.
    """
    tables = Tables(spark, data_dir)
    areas = load_mixes(tables).join(load_area_rents(tables), "postal_code", "left")
    areas = materialize(
        areas.withColumn(
            "role",
            assign_holdout_split(F.col("rent").isNotNull(), F.col("postal_code")),
        )
    )
    model = fit_ridge(areas.filter(F.col("role") == "train"), "rent", penalty)
    predictions = areas.select(
        "postal_code", "role", "rent", prediction(model).alias("predicted_rent")
    )
    return Output(spark, output_dir).write_all(
        rent_model=model, predicted_rents=predictions
    )["predicted_rents"]


def find_pareto_frontier(candidates: DataFrame) -> DataFrame:
    """Return the non-dominated candidates in each `city`, minimizing `rent` and maximizing `venue_count`.

    Only the minimum rent per venue count is needed to test dominance. Counts that sum to v have at most
    sqrt(2v) + 1 distinct values, so window partitions stay small regardless of how many areas a city has.
    """
    min_rents = candidates.groupBy("city", "venue_count").agg(
        F.min("rent").alias("cheapest")
    )
    higher_count_window = (
        Window.partitionBy("city")
        .orderBy(F.desc("venue_count"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    min_rents = min_rents.withColumn(
        "cheapest_busier",
        F.coalesce(F.min("cheapest").over(higher_count_window), F.lit(float("inf"))),
    )
    joined = skew_join(
        candidates, min_rents, ["city", "venue_count"], spread_by="postal_code"
    )
    rent = F.col("rent")
    is_pareto_optimal = (rent - F.col("cheapest") <= RENT_TOLERANCE) & (
        F.col("cheapest_busier") - rent > RENT_TOLERANCE
    )
    return joined.filter(is_pareto_optimal).select(*candidates.columns)
