"""Assign areas to clusters with a saved model and evaluate the assignments.

The `model` argument is the `centres` table of a fitted model. It defaults to `saved_centroids`.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areascope.operators import kmeans
from areascope.operators.mixes import VECTOR_COLUMNS, with_mix
from areascope.operators.relational import require_unique
from areascope.operators.silhouette import compute_cluster_quality
from areascope.operators.vectors import Centres
from areascope.plans.venues.features import load_mixes
from areascope.plans.venues.proximity import load_catalogue_mixes
from areascope.plans.venues.searches import load_responses
from areascope.runtime import materialize
from areascope.sinks.versioned import Output
from areascope.sources.responses import usable
from areascope.sources.tables import Tables


def kmeans_assign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: DataFrame | None = None,
) -> DataFrame:
    """Assign each postal area to the nearest centre of the saved model and write the labels."""
    tables = Tables(spark, data_dir)
    labelled_mixes = kmeans.with_cluster(load_mixes(tables), load_model(tables, model))
    return Output(spark, output_dir).write(
        "area_labels",
        labelled_mixes.select("postal_code", "cluster", "squared_distance"),
    )


def cluster_silhouette(
    spark: SparkSession, data_dir: str, *, labels: DataFrame | None = None
) -> DataFrame:
    """Compute each cluster's compactness (`inertia`) and separation (`silhouette`)."""
    return compute_cluster_quality(
        materialize(
            load_labelled(Tables(spark, data_dir), labels).select(
                "cluster", *VECTOR_COLUMNS
            )
        )
    )


def segment_drift(
    spark: SparkSession, data_dir: str, *, model: DataFrame | None = None
) -> DataFrame:
    """Count areas by cluster transition between their earliest and latest search."""
    tables = Tables(spark, data_dir)
    centres = load_model(tables, model)
    search_struct = F.struct("fetched_at", "response_id", "items")
    searches = usable(load_responses(tables, ["category"])).filter(F.size("items") > 0)
    first_last_searches = searches.groupBy("postal_code").agg(
        F.min(search_struct).alias("oldest"), F.max(search_struct).alias("newest")
    )
    areas = first_last_searches.filter("oldest.response_id != newest.response_id")
    for search_col, label_col in (("oldest", "from_cluster"), ("newest", "to_cluster")):
        labelled_mixes = kmeans.with_cluster(
            with_mix(areas, F.col(f"{search_col}.items.category")), centres
        )
        areas = labelled_mixes.select(*areas.columns, F.col("cluster").alias(label_col))
    return _crosstab(areas, "from_cluster", "to_cluster")


def source_agreement(
    spark: SparkSession, data_dir: str, *, model: DataFrame | None = None
) -> DataFrame:
    """Cross-tabulate area labels from stored searches and the catalogue to check if the sources are interchangeable."""
    tables = Tables(spark, data_dir)
    cluster = kmeans.nearest_centre(load_model(tables, model))["cluster"]
    search_labels = load_mixes(tables).select(
        "postal_code", cluster.alias("search_cluster")
    )
    catalogue_labels = load_catalogue_mixes(tables).select(
        "postal_code", cluster.alias("catalogue_cluster")
    )
    return _crosstab(
        search_labels.join(catalogue_labels, "postal_code"),
        "search_cluster",
        "catalogue_cluster",
    ).dropna()


def load_model(tables: Tables, model: DataFrame | None = None) -> Centres:
    """Load the cluster centres from `model`, defaulting to the saved model."""
    return kmeans.load_centres(
        tables.read("saved_centroids") if model is None else model
    )


def load_labels(
    tables: Tables, labels: DataFrame | None, mixes: DataFrame | None = None
) -> DataFrame:
    """Return one `cluster` per labelled `postal_code`, from `labels` if provided, otherwise from the saved model.

    Conflicting labels for a postal code raise an error. Pass precomputed `mixes` to avoid reparsing the responses.
    """
    if labels is not None:
        return require_unique(
            labels.select("postal_code", "cluster").dropna().distinct(), "postal_code"
        )
    return kmeans.with_cluster(
        load_mixes(tables, stored=mixes), load_model(tables)
    ).select("postal_code", "cluster")


def load_labelled(
    tables: Tables, labels: DataFrame | None = None, count_named: bool = False
) -> DataFrame:
    """Load each area's current venue mix and label it with `label_mixes`."""
    return label_mixes(load_mixes(tables, count_named), tables, labels)


def label_mixes(
    mixes: DataFrame, tables: Tables, labels: DataFrame | None
) -> DataFrame:
    """Add `cluster` by joining `labels` on `postal_code`, or by applying the saved model if `labels` is None."""
    if labels is None:
        return kmeans.with_cluster(mixes, load_model(tables))
    return mixes.join(labels.select("postal_code", "cluster").dropna(), "postal_code")


def _crosstab(areas: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Count areas per label pair, with each pair's `fraction` of the areas that share its `source_col` label."""
    counts = areas.groupBy(source_col, target_col).agg(F.count("*").alias("area_count"))
    return counts.withColumn(
        "fraction",
        F.col("area_count") / F.sum("area_count").over(Window.partitionBy(source_col)),
    )
