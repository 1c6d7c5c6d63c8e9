"""Jobs that fit k-means segmentation models."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.functions.values import nested_literal
from areascope.operators import kmeans
from areascope.operators.group_kmeans import cluster_each_group
from areascope.operators.mixes import VECTOR_COLUMNS, cluster_means
from areascope.operators.silhouette import compute_cluster_quality
from areascope.plans.rents.reported import RENT_TOLERANCE, load_area_rents
from areascope.plans.segments.labels import load_model
from areascope.plans.venues.features import load_city_mixes, load_mixes
from areascope.runtime import materialize, run_concurrently
from areascope.sinks.versioned import Output
from areascope.sources.tables import Tables

DEFAULT_NUM_CLUSTERS = 5
SEED = 0


def kmeans_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = DEFAULT_NUM_CLUSTERS,
    seed: int = SEED,
    area_mixes: DataFrame | None = None,
) -> DataFrame:
    """Fit and save a k-means model of the areas' venue mixes. Return its weights with each cluster's area count."""
    mixes = materialize(
        load_mixes(Tables(spark, data_dir), stored=area_mixes).select(*VECTOR_COLUMNS)
    )
    centres = kmeans.fit(mixes, k, seed)
    saved_model = Output(spark, output_dir).write(
        "centres", kmeans.centres_to_df(spark, centres)
    )
    cluster_sizes = (
        kmeans.with_cluster(mixes, centres)
        .groupBy("cluster")
        .agg(F.count("*").alias("area_count"))
    )
    return (
        saved_model.dropna()
        .withColumnRenamed("cluster_no", "cluster")
        .join(cluster_sizes, "cluster")
    )


def kmeans_refine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: DataFrame | None = None,
    area_mixes: DataFrame | None = None,
) -> DataFrame:
    """Warm-start k-means from the saved centres, so cluster IDs keep their meaning between runs.

    Writes the new centres and each area's label before and after refitting.
    """
    tables = Tables(spark, data_dir)
    mixes = materialize(
        load_mixes(tables, stored=area_mixes).select("postal_code", *VECTOR_COLUMNS)
    )
    initial_centres = load_model(tables, model)
    assignment_centres, final_centres = kmeans.refine_centres(mixes, initial_centres)
    initial_assignments = kmeans.with_cluster(mixes, initial_centres).withColumnRenamed(
        "cluster", "first_cluster"
    )
    labels = initial_assignments.select(
        "postal_code",
        "first_cluster",
        kmeans.nearest_centre(assignment_centres)["cluster"].alias("cluster"),
    )
    outputs = Output(spark, output_dir).write_all(
        centres=kmeans.centres_to_df(spark, final_centres), refined_labels=labels
    )
    return outputs["refined_labels"]


def kmeans_choose_k(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_k: int = 2,
    max_k: int = 8,
    seed: int = SEED,
    area_mixes: DataFrame | None = None,
) -> DataFrame:
    """Fit a model for each candidate k and save the one with the highest mean silhouette score.

    Writes each area's label for every k, along with that model's inertia, silhouette score and `chosen` flag.
    """
    mixes = materialize(
        load_mixes(Tables(spark, data_dir), stored=area_mixes).select(
            "postal_code", *VECTOR_COLUMNS
        )
    )
    centres_by_k = kmeans.fit_for_each_k(mixes, range(min_k, max_k + 1), seed)
    valid_models = {
        k: centres for k, centres in centres_by_k.items() if len(centres.clusters) == k
    }
    label_structs = [
        F.struct(F.lit(k), kmeans.nearest_centre(centres)["cluster"])
        for k, centres in valid_models.items()
    ]
    labelled_mixes = materialize(
        mixes.withColumn(
            "labels",
            F.array(*label_structs).cast("array<struct<k: int, cluster: int>>"),
        )
    )
    assignments = labelled_mixes.select(
        "postal_code", *VECTOR_COLUMNS, F.inline("labels")
    )

    mean_silhouette = F.sum(F.col("silhouette") * F.col("area_count")) / F.sum(
        "area_count"
    )
    quality_by_k = compute_cluster_quality(assignments, "k").groupBy("k")
    scores = quality_by_k.agg(
        F.sum("inertia").alias("inertia"), mean_silhouette.alias("silhouette")
    ).collect()
    best_score = min(
        scores, key=lambda score: (-score.silhouette, score.k), default=None
    )
    output = Output(spark, output_dir)
    if best_score:
        output.write("centres", kmeans.centres_to_df(spark, valid_models[best_score.k]))
    scores_by_k = nested_literal(
        {
            score.k: {**score.asDict(), "chosen": score is best_score}
            for score in scores
        },
        "map<string, struct<inertia: double, silhouette: double, chosen: boolean>>",
    )
    scored_assignments = assignments.withColumn(
        "score", scores_by_k[F.col("k").cast("string")]
    )
    return output.write(
        "labels_by_k",
        scored_assignments.select("k", "postal_code", "cluster", "score.*"),
    )


def kmeans_per_city(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = DEFAULT_NUM_CLUSTERS,
    seed: int = SEED,
    area_mixes: DataFrame | None = None,
) -> DataFrame:
    """Fit a separate model for each city and write all cluster centres to one table.

    The table is sparse: it holds only positive weights, plus one row with a null category for each centre.
    """
    mixes = load_city_mixes(Tables(spark, data_dir), stored=area_mixes)
    labelled_mixes = cluster_each_group(mixes, "city", "postal_code", k, seed)
    centres = cluster_means(labelled_mixes, ["city"]).selectExpr(
        "city", "cluster AS cluster_no", "category", "weight", "size AS area_count"
    )
    labels = labelled_mixes.select("postal_code", "city", "cluster")
    return Output(spark, output_dir).write_all(
        city_centres=centres, city_labels=labels
    )["city_labels"]


def kmeans_rent_and_venues(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = DEFAULT_NUM_CLUSTERS,
    seed: int = SEED,
    area_mixes: DataFrame | None = None,
) -> DataFrame:
    """Cluster areas by rent and venue mix, scaling rent to match the total variance of the category shares.

    The saved centres hold a 'rent' feature, one 'share:<category>' feature per category, and the rent multiplier.
    """
    tables = Tables(spark, data_dir)
    mixes = load_mixes(tables, stored=area_mixes).select("postal_code", *VECTOR_COLUMNS)
    areas = materialize(mixes.join(load_area_rents(tables), "postal_code"))
    (rent_mean, rent_stddev, rent_range), (share_variance,) = run_concurrently(
        spark,
        areas.agg(
            F.avg("rent"), F.stddev_pop("rent"), F.max("rent") - F.min("rent")
        ).first,
        cluster_means(areas.withColumn("cluster", F.lit(0)))
        .agg(F.sum(F.col("scatter") / F.col("size")))
        .first,
    )
    multiplier = (
        math.sqrt(share_variance) / rent_stddev
        if rent_range and rent_range > RENT_TOLERANCE
        else 0.0
    )

    # Mean-centre the rent for numerical stability; this does not affect distances.
    offset = (rent_mean or 0.0) * multiplier
    features = areas.withColumns(
        {
            "categories": F.expr(
                "array_prepend(transform(categories, name -> concat('share:', name)), 'rent')"
            ),
            "shares": F.array_prepend("shares", F.col("rent") * multiplier - offset),
        }
    )
    centres = kmeans.fit(features, k, seed)
    model = kmeans.centres_to_df(spark, centres).select(
        "cluster_no",
        F.col("category").alias("feature"),
        (
            F.col("weight") + F.when(F.col("category") == "rent", offset).otherwise(0.0)
        ).alias("weight"),
        F.lit(multiplier).alias("rent_multiplier"),
    )
    labels = kmeans.with_cluster(features, centres).select(
        "postal_code", "rent", "cluster"
    )
    outputs = Output(spark, output_dir).write_all(
        rent_and_venue_centres=model, rent_and_venue_labels=labels
    )
    return outputs["rent_and_venue_labels"]
