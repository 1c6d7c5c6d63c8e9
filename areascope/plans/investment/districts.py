"""Study results aggregated by district, since investors know districts by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.operators.mixes import category_totals
from areascope.operators.rules import NameRuleSet
from areascope.operators.skew import skew_join
from areascope.plans.areas.districts import DISTRICT_KEYS
from areascope.plans.rents.delivered import load_pair_rents
from areascope.plans.segments.labels import load_labels
from areascope.plans.venues.features import build_response_mixes
from areascope.plans.venues.searches import load_responses
from areascope.runtime import materialize, run_concurrently
from areascope.sinks.versioned import Output
from areascope.sources.responses import get_current_responses
from areascope.sources.tables import Tables


def district_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    labels: DataFrame | None = None
) -> DataFrame:
    """Write each district's mean rent, distinct venue count and most common cluster.

    A postal code in several districts counts fully in each. Venues are deduplicated within a district by the search
    service's ID; those without an ID are excluded. `cluster_share` is the fraction of labelled areas in the most
    common cluster. Ties are broken by category name and by lowest cluster ID.
    """
    tables = Tables(spark, data_dir)
    areas, responses = run_concurrently(
        spark,
        lambda: materialize(
            _district_areas(
                load_pair_rents(tables, NameRuleSet(tables.read("name_rules")))
            )
        ),
        lambda: materialize(
            get_current_responses(load_responses(tables, ["service_id", "category"]))
        ),
    )
    venues_with_id = F.array_distinct(
        F.filter("items", lambda item: item["service_id"].isNotNull())
    )
    labels = load_labels(tables, labels, build_response_mixes(responses))
    venues_and_labels = responses.select(
        "postal_code", venues_with_id.alias("venues")
    ).join(labels, "postal_code", "full")
    areas = materialize(
        skew_join(
            areas, venues_and_labels, ["postal_code"], "left", spread_by="district"
        )
    )
    profiles = (
        _compute_area_stats(areas)
        .join(_compute_venue_stats(areas), DISTRICT_KEYS, "left")
        .fillna(0, "venue_count")
    )
    columns = [
        *DISTRICT_KEYS,
        "rent",
        "area_count",
        "venue_count",
        "top_category",
        "cluster",
        "cluster_share",
    ]
    return Output(spark, output_dir).write(
        "district_profiles", profiles.select(columns)
    )


def _district_areas(pair_rents: DataFrame) -> DataFrame:
    """Return one row per district-code pair with the sum (`total`) and count (`priced`) of its non-null rents."""
    pairs = pair_rents.groupBy(*DISTRICT_KEYS, "postal_code")
    return pairs.agg(F.sum("rent").alias("total"), F.count("rent").alias("priced"))


def _compute_area_stats(areas: DataFrame) -> DataFrame:
    by_cluster = areas.groupBy(*DISTRICT_KEYS, "cluster").agg(
        F.count("*").alias("areas"),
        F.sum("total").alias("total"),
        F.sum("priced").alias("priced"),
    )
    is_labelled = F.col("cluster").isNotNull()
    labelled_count = F.when(is_labelled, F.col("areas"))
    return by_cluster.groupBy(*DISTRICT_KEYS).agg(
        F.try_divide(F.sum("total"), F.sum("priced")).alias("rent"),
        F.sum("areas").alias("area_count"),
        F.min(F.when(is_labelled, F.struct(-F.col("areas"), "cluster")))[
            "cluster"
        ].alias("cluster"),
        (F.max(labelled_count) / F.sum(labelled_count)).alias("cluster_share"),
    )


def _compute_venue_stats(areas: DataFrame) -> DataFrame:
    """Return each district's distinct venue count and top category.

    A venue listed under two categories counts towards both, but only once in `venue_count`.
    """
    listings = areas.select(*DISTRICT_KEYS, F.inline("venues")).distinct()
    venue_counts = listings.groupBy(*DISTRICT_KEYS).agg(
        F.count_distinct("service_id").alias("venue_count")
    )
    category_stats = category_totals(
        listings.withColumn("venue_count", F.lit(1)), DISTRICT_KEYS
    )
    return venue_counts.join(
        category_stats.select(*DISTRICT_KEYS, "top_category"), DISTRICT_KEYS
    )
