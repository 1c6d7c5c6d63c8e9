"""Segmentation validation: bootstrap stability of cluster labels and permutation tests of rent differences."""

from pyspark.sql import DataFrame, SparkSession

from areascope.operators import kmeans
from areascope.operators.bootstrap import with_stability
from areascope.operators.mixes import VECTOR_COLUMNS
from areascope.operators.permutation import run_permutation_test
from areascope.plans.rents.delivered import load_profiles
from areascope.plans.segments.labels import load_labels
from areascope.plans.segments.models import SEED, DEFAULT_NUM_CLUSTERS
from areascope.plans.venues.features import load_mixes
from areascope.runtime import materialize, run_concurrently
from areascope.sources.tables import Tables

NUM_REFITS = 50
# Including the observed labels gives 2,000 samples, so the p-value's standard error is at most about 0.011.
NUM_PERMUTATIONS = 1999


def segment_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_NUM_CLUSTERS,
    seed: int = SEED,
    refits: int = NUM_REFITS,
    area_mixes: DataFrame | None = None,
) -> DataFrame:
    """Fit k-means and compute the fraction of refits on resampled venue lists in which each area keeps its cluster.

    Low `stability` means that the label depends on a few venues or that the area lies between two clusters.
    """
    mixes = load_mixes(Tables(spark, data_dir), stored=area_mixes)
    mixes = materialize(mixes.select("postal_code", "item_count", *VECTOR_COLUMNS))
    stability_scores = with_stability(
        mixes, "postal_code", kmeans.fit(mixes, k, seed), refits, seed
    )
    return stability_scores.select("postal_code", "item_count", "cluster", "stability")


def cluster_rent_significance(
    spark: SparkSession,
    data_dir: str,
    *,
    labels: DataFrame | None = None,
    shuffles: int = NUM_PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Run a permutation test per city on the variance in area rents explained by the clusters.

    `explained` is the between-cluster fraction of the variance. `p_value` is the fraction of within-city label
    permutations that explain at least as much. Both are null for a city with only one cluster or one distinct rent.
    Only areas with both a rent and a label are included.
    """
    tables = Tables(spark, data_dir)
    profiles, area_labels = run_concurrently(
        spark,
        lambda: load_profiles(tables),
        lambda: materialize(load_labels(tables, labels)),
    )
    areas = profiles.join(area_labels, "postal_code")
    test_results = run_permutation_test(
        areas, "city", "postal_code", "cluster", "rent", shuffles, seed
    )
    return test_results.withColumnsRenamed(
        {"row_count": "area_count", "label_count": "cluster_count"}
    )
