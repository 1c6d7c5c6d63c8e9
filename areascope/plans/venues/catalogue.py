"""Venue catalogue cleaning: name normalization, duplicate detection, chain detection and category imputation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areascope.functions.text import normalize_name
from areascope.functions.values import assign_holdout_split
from areascope.operators import name_classifier
from areascope.operators.density import (
    filter_linkable_points,
    with_proximity_components,
)
from areascope.operators.relational import with_group_size
from areascope.operators.rules import NameRuleSet
from areascope.operators.spatial import locate
from areascope.runtime import materialize
from areascope.sinks.versioned import Output
from areascope.sources.tables import Tables

VENUE_POINT_COLUMNS = ("venue_latitude", "venue_longitude")


def canonicalize_names(
    spark: SparkSession, data_dir: str, *, aliases: DataFrame | None = None
) -> DataFrame:
    """Apply the 'venue' name rules in order to every string column of the catalogue, and flag `changed` rows.

    An optional alias table of any size replaces whole values before the rules run (see `compose_aliases`).
    """
    tables = Tables(spark, data_dir)
    venues = load_venues(tables, "venue", "category", "postal_code")
    rules = NameRuleSet(tables.read("name_rules"), aliases)
    rewrites = {
        name: rules.rewrite(F.col(name), "venue")
        for name, data_type in venues.dtypes
        if data_type == "string"
    }
    rewritten = reduce(
        rules.rename, rewrites, venues.withColumn("old", F.struct(*rewrites))
    ).withColumns(rewrites)
    return rewritten.select(
        *venues.columns, (F.struct(*rewrites) != F.col("old")).alias("changed")
    )


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rule candidates: categories that differ from a more frequent one only in case, spacing or Unicode form.

    All other jobs match categories exactly, so each variant splits a category's share in the venue mixes.
    """
    venues = load_venues(Tables(spark, data_dir), "category").dropna()
    counts = venues.groupBy("category").agg(F.count("*").alias("venue_count"))
    variant_window = Window.partitionBy(
        F.collate(normalize_name(F.col("category")), "UNICODE")
    )
    preferred = F.first("category").over(
        variant_window.orderBy(F.desc("venue_count"), "category")
    )
    return counts.withColumn("preferred", preferred).filter("category != preferred")


def duplicate_venues(
    spark: SparkSession, data_dir: str, *, reach_m: float = 50
) -> DataFrame:
    """Find places listed under multiple venue ids, which would inflate venue counts.

    Listings with the same name, ignoring case and spacing, are linked if they are at most `reach_m` apart. Each
    connected component is one place. Returns every venue with its place's minimum id and listing count.
    """
    tables = Tables(spark, data_dir)
    venues = load_venues(tables, "venue", *VENUE_POINT_COLUMNS)
    listings = (
        tables.read("venues")
        .select(*venues.columns)
        .filter("venue_id IS NOT NULL AND trim(venue) != ''")
    )
    points = locate(
        listings.withColumn("venue", normalize_name(F.col("venue"))),
        *VENUE_POINT_COLUMNS
    )
    # Deduplicate after filtering, when few rows remain, to avoid two shuffles of the full catalogue.
    candidates = materialize(
        filter_linkable_points(points, "venue_id", reach_m, by=["venue"]).distinct()
    )
    places = with_proximity_components(
        candidates, "venue_id", reach_m, "place_id", by=["venue"]
    ).select("venue_id", "place_id")
    duplicates = with_group_size(
        places, "place_id", "venue_id", "listing_count"
    ).filter("listing_count > 1")
    return venues.join(duplicates, "venue_id", "left").select(
        "venue_id",
        F.coalesce("place_id", "venue_id").alias("place_id"),
        F.coalesce("listing_count", F.lit(1)).alias("listing_count"),
    )


def frequent_venue_names(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find venue chains: names shared by at least `min_share` of the named venues, ignoring case and spacing.

    The counts are exact.
    """
    venues = load_venues(Tables(spark, data_dir), "venue").filter(F.trim("venue") != "")
    counts = venues.groupBy(normalize_name(F.col("venue")).alias("chain_name")).agg(
        F.count("*").alias("venue_estimate")
    )
    return counts.filter(
        F.col("venue_estimate") / venues.select(F.count("*")).scalar() >= min_share
    )


def venue_category_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each named venue's category from its name, so uncategorised venues can be included in the mixes.

    A fifth of the categorised venues (`role` 'test') is held out from training to evaluate the saved model.
    """
    venues = load_venues(Tables(spark, data_dir), "venue", "category").filter(
        F.trim("venue") != ""
    )
    venues = materialize(
        venues.withColumn(
            "role", assign_holdout_split(F.col("category") != "", F.col("venue_id"))
        )
    )
    model = name_classifier.train(
        venues.filter(F.col("role") == "train"), "venue", "category"
    )
    output = Output(spark, output_dir)
    predictions = name_classifier.predict(
        venues, "venue_id", "venue", output.write("category_model", model)
    )
    return output.write(
        "predicted_categories",
        predictions.select("venue_id", "role", "category", "predicted_category"),
    )


def load_venues(tables: Tables, *columns: str) -> DataFrame:
    """Load deduplicated venues with the given columns."""
    return tables.read_once("venues", "venue_id", *columns)


def load_venue_points(tables: Tables, *columns: str) -> DataFrame:
    """Load deduplicated venues with valid coordinates as points for the spatial operators."""
    return locate(
        load_venues(tables, *columns, *VENUE_POINT_COLUMNS), *VENUE_POINT_COLUMNS
    )
