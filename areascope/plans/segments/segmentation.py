"""End-to-end area segmentation from raw deliveries or tabular sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.operators import kmeans
from areascope.operators.mixes import (
    sort_categories_by_frequency,
    rank_columns,
    with_top_categories,
)
from areascope.operators.vectors import Centres
from areascope.plans.rents.delivered import load_profiles
from areascope.plans.rents.reported import load_area_rents
from areascope.plans.segments.models import SEED, DEFAULT_NUM_CLUSTERS
from areascope.plans.venues.features import TOP_RANKS, load_mixes
from areascope.plans.venues.proximity import load_catalogue_mixes
from areascope.runtime import materialize, run_concurrently
from areascope.sinks.versioned import Output
from areascope.sources.responses import SEARCH_LIMIT, SEARCH_RADIUS_M
from areascope.sources.tables import Tables


def area_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    city: str | None = None,
    k: int = DEFAULT_NUM_CLUSTERS,
    seed: int = SEED,
    ranks: int = TOP_RANKS,
) -> DataFrame:
    """Cluster areas by venue mix from raw deliveries, and write each area's rent, cluster and top categories.

    Rent is not a clustering feature. Areas without venues are kept with a null cluster.
    """
    tables = Tables(spark, data_dir)
    profiles, mixes = run_concurrently(
        spark,
        lambda: materialize(load_profiles(tables, city)),
        lambda: materialize(load_mixes(tables)),
    )
    centres = fit_to_profiles(profiles, mixes, k, seed)
    outputs = Output(spark, output_dir).write_all(
        segments=segments(profiles, mixes, centres, ranks),
        centres=kmeans.centres_to_df(spark, centres),
    )
    return outputs["segments"].drop("city")


def catalog_area_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    radius_m: float = SEARCH_RADIUS_M,
    limit: int = SEARCH_LIMIT,
    k: int = DEFAULT_NUM_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Segment every registered area by its nearest catalogue venues, without using the search service."""
    tables = Tables(spark, data_dir)
    tables.check("postal_areas", "venues", "rent_reports", "district_codes")
    mixes = materialize(load_catalogue_mixes(tables, radius_m, limit))
    centres = kmeans.fit(mixes, k, seed)
    areas = tables.read("postal_areas").join(
        load_area_rents(tables), "postal_code", "left"
    )
    segmented_areas = areas.join(
        kmeans.with_cluster(mixes, centres), "postal_code", "left"
    ).select(
        "postal_code",
        "city",
        "rent",
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("venue_count"),
        F.get(sort_categories_by_frequency(), 0)["category"].alias("top_category"),
        "cluster",
    )
    outputs = Output(spark, output_dir).write_all(
        catalogue_segments=segmented_areas,
        catalogue_centres=kmeans.centres_to_df(spark, centres),
    )
    return outputs["catalogue_segments"]


def fit_to_profiles(
    profiles: DataFrame, mixes: DataFrame, k: int, seed: int
) -> Centres:
    """Fit k-means on the venue mixes of only those areas that have a rent profile."""
    return kmeans.fit(mixes.join(profiles, "postal_code", "left_semi"), k, seed)


def segments(
    profiles: DataFrame, mixes: DataFrame, centres: Centres, ranks: int = TOP_RANKS
) -> DataFrame:
    """Add `cluster` and the most frequent categories to each profile. These are null for areas without venues."""
    profiled_mixes = mixes.join(profiles, "postal_code", "left_semi")
    labelled_mixes = kmeans.with_cluster(
        with_top_categories(profiled_mixes, ranks, pad_from=mixes), centres
    )
    return profiles.join(
        labelled_mixes.select("postal_code", "cluster", *rank_columns(ranks)),
        "postal_code",
        "left",
    )
