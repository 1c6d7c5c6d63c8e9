"""Per-cluster reports.

Each job accepts an optional `labels` DataFrame with `postal_code` and `cluster` columns. If it is omitted, areas
are labelled with the saved model.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areascope.operators.mixes import explode_mixes, rank_columns, with_top_categories
from areascope.operators.ranking import top_per_group
from areascope.operators.rules import NameRuleSet
from areascope.plans.rents.delivered import load_pair_rents
from areascope.plans.segments.labels import label_mixes, load_labelled
from areascope.plans.venues.features import TOP_RANKS, load_mixes
from areascope.runtime import materialize, run_concurrently
from areascope.sinks.versioned import Output
from areascope.sources.tables import Tables

TYPICAL_CATEGORIES = 3
# Clusters with fewer areas than this are treated as outliers rather than neighbourhood types.
MIN_AREAS = 2


class ClusterStats(NamedTuple):
    """Aggregates shared by the reports: the results of `venue_counts`, `mean_rents` and `category_counts`."""

    sizes: DataFrame
    rents: DataFrame
    counts: DataFrame


def cluster_mean_rent(
    spark: SparkSession, data_dir: str, *, labels: DataFrame | None = None
) -> DataFrame:
    """Compute each cluster's mean rent over district rows, so a postal code in three districts counts three times."""
    tables = Tables(spark, data_dir)
    district_rents = load_pair_rents(tables, NameRuleSet(tables.read("name_rules")))
    return mean_rents(
        load_labelled(tables) if labels is None else labels.dropna(subset="cluster"),
        district_rents,
    )


def cluster_venue_counts(
    spark: SparkSession, data_dir: str, *, labels: DataFrame | None = None
) -> DataFrame:
    """Count the named venues returned for each cluster's areas. A venue returned for two areas counts twice."""
    return venue_counts(
        load_labelled(Tables(spark, data_dir), labels, count_named=True)
    ).drop("area_count")


def cluster_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    labels: DataFrame | None = None,
    ranks: int = TOP_RANKS,
) -> DataFrame:
    """Write the labelled areas with their most frequent categories, partitioned by cluster."""
    tables = Tables(spark, data_dir)
    ranked_mixes = with_top_categories(materialize(load_mixes(tables)), ranks)
    member_areas = members(label_mixes(ranked_mixes, tables, labels), ranks)
    return Output(spark, output_dir).write(
        "cluster_members", member_areas, partition_by=["cluster"]
    )


def cluster_summary(
    spark: SparkSession, data_dir: str, *, labels: DataFrame | None = None
) -> DataFrame:
    """Summarise each cluster for investors: size, mean rent, venue count, typical categories and an outlier flag."""
    return summarize_clusters(load_cluster_stats(Tables(spark, data_dir), labels))


def cluster_distinctive_categories(
    spark: SparkSession,
    data_dir: str,
    *,
    labels: DataFrame | None = None,
    ranks: int = TOP_RANKS,
    min_venues: int = 5,
) -> DataFrame:
    """Return each cluster's top categories by `lift`: their share within the cluster divided by their overall share."""
    counts = materialize(
        category_counts(load_labelled(Tables(spark, data_dir), labels))
    )
    candidates = with_lift(counts, "category").filter(
        F.col("venue_count") >= min_venues
    )
    # Within a cluster, lift is proportional to venue_count / overall.
    sort_keys = [
        *_order_by_fraction_desc("venue_count", "overall"),
        F.desc("venue_count"),
        "category",
    ]
    top_categories = top_per_group(candidates, ["cluster"], sort_keys, ranks, "rank_no")
    return top_categories.select(
        "cluster", "rank_no", "category", "venue_count", "lift"
    )


def load_cluster_stats(tables: Tables, labels: DataFrame | None) -> ClusterStats:
    """Load the inputs and compute cluster statistics, using the saved model if `labels` is None."""
    labelled_mixes, district_rents = run_concurrently(
        tables.spark,
        lambda: materialize(load_labelled(tables, labels, count_named=True)),
        lambda: load_pair_rents(tables, NameRuleSet(tables.read("name_rules"))),
    )
    return compute_cluster_stats(labelled_mixes, district_rents)


def compute_cluster_stats(
    labelled_mixes: DataFrame, district_rents: DataFrame
) -> ClusterStats:
    """Aggregate labelled mixes and district rents by cluster, materializing the results concurrently for reuse."""
    aggregates = (
        venue_counts(labelled_mixes),
        mean_rents(labelled_mixes, district_rents),
        category_counts(labelled_mixes),
    )
    return ClusterStats(
        *run_concurrently(
            labelled_mixes.sparkSession,
            *(partial(materialize, df) for df in aggregates),
        )
    )


def mean_rents(labels: DataFrame, district_rents: DataFrame) -> DataFrame:
    """Compute the count and mean of the non-null rents across each cluster's district rows."""
    area_totals = district_rents.groupBy("postal_code").agg(
        F.sum("rent").alias("total"), F.count("rent").alias("rows")
    )
    return (
        area_totals.join(labels.select("postal_code", "cluster"), "postal_code")
        .groupBy("cluster")
        .agg(
            F.sum("rows").alias("rent_rows"),
            F.try_divide(F.sum("total"), F.sum("rows")).alias("mean_rent"),
        )
    )


def venue_counts(labelled_mixes: DataFrame) -> DataFrame:
    """Count the areas and named venues in each cluster."""
    return labelled_mixes.groupBy("cluster").agg(
        F.count("*").alias("area_count"), F.sum("named_count").alias("venue_count")
    )


def members(labelled_mixes: DataFrame, ranks: int) -> DataFrame:
    """Select the postal code, cluster and top category columns for a cluster membership report."""
    return labelled_mixes.select("postal_code", "cluster", *rank_columns(ranks))


def category_counts(labelled_mixes: DataFrame) -> DataFrame:
    """Sum `venue_count` by cluster and category. The result has as many rows as a model has weights."""
    exploded_mixes = explode_mixes(labelled_mixes, "cluster")
    return exploded_mixes.groupBy("cluster", "category").agg(
        F.sum("venue_count").alias("venue_count")
    )


def with_lift(counts: DataFrame, group_col: str) -> DataFrame:
    """Add each group's `overall` count, in-cluster `share` and `lift` to venue counts by cluster and `group_col`."""
    total_venues = F.sum("venue_count")
    shares = counts.withColumns(
        {
            "overall": total_venues.over(Window.partitionBy(group_col)),
            "share": F.col("venue_count")
            / total_venues.over(Window.partitionBy("cluster")),
        }
    )
    return shares.withColumn(
        "lift",
        F.col("share") / (F.col("overall") / counts.select(total_venues).scalar()),
    )


def format_top_categories(counts: DataFrame, output_col: str) -> DataFrame:
    """Format each cluster's three most frequent categories as a comma-separated string."""
    top_categories = top_per_group(
        counts,
        ["cluster"],
        [F.desc("venue_count"), "category"],
        TYPICAL_CATEGORIES,
        "rank_no",
    )
    return top_categories.groupBy("cluster").agg(
        F.expr("listagg(category, ', ') WITHIN GROUP (ORDER BY rank_no)").alias(
            output_col
        )
    )


def summarize_clusters(stats: ClusterStats) -> DataFrame:
    """Join the cluster statistics into one summary row per cluster."""
    return (
        stats.sizes.join(stats.rents, "cluster", "left")
        .join(
            format_top_categories(stats.counts, "typical_categories"), "cluster", "left"
        )
        .withColumn("outlier", F.col("area_count") < MIN_AREAS)
        .select(
            "cluster",
            "area_count",
            "mean_rent",
            "venue_count",
            "typical_categories",
            "outlier",
        )
    )


def _order_by_fraction_desc(numerator_col: str, denominator_col: str) -> list[Column]:
    """Build exact descending sort keys for fractions up to 1. Two base-10^18 digits distinguish any unequal pair."""

    def scale_expr(operand: str) -> str:
        return f"(cast({operand} AS decimal(19, 0)) * {10**18}BD)"

    remainder = f"{scale_expr(numerator_col)} % {denominator_col}"
    return [
        F.expr(f"{scale_expr(operand)} div {denominator_col}").desc()
        for operand in (numerator_col, remainder)
    ]
