"""Compute exact silhouette scores in two passes.

Under squared Euclidean distance, a point's mean distance to a cluster's members equals its distance to the centroid
plus the members' mean distance to that centroid. This avoids computing pairwise distances.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from areascope.operators.kmeans import MAX_MODEL_WEIGHTS
from areascope.operators.mixes import VECTOR_COLUMNS, cluster_means
from areascope.operators.vectors import TIE, Centres, MixMatrix
from areascope.runtime import collect_bounded


def compute_cluster_quality(
    labelled_df: DataFrame, labelling_col: str | None = None
) -> DataFrame:
    """Compute each cluster's `area_count`, mean `silhouette` and `inertia` around its own mean.

    To score several labellings at once, pass the integer column that identifies them as `labelling_col`.
    The input is read twice, so it should be materialized.
    """
    labelling_key = F.col(labelling_col) if labelling_col else F.lit(0)
    assignments = labelled_df.select(
        labelling_key.alias("labelling"), "cluster", *VECTOR_COLUMNS
    )
    means = collect_bounded(
        cluster_means(assignments, ["labelling"]),
        MAX_MODEL_WEIGHTS,
        "weights in the cluster means",
    )
    labelling_ids = {row.labelling for row in means}
    stats_by_labelling = {
        key: _unpack_cluster_stats([row for row in means if row.labelling == key])
        for key in labelling_ids
    }

    @F.arrow_udf("struct<score: double, distance: double>")
    def score_batch(
        keys: pa.Array, clusters: pa.Array, categories: pa.Array, shares: pa.Array
    ) -> pa.Array:
        result = np.zeros((2, len(keys)))
        for key, stats in stats_by_labelling.items():
            indices = np.flatnonzero(keys.to_numpy() == key)
            mixes = MixMatrix(categories.take(indices), shares.take(indices))
            result[:, indices] = _compute_silhouette_scores(
                mixes, clusters.to_numpy()[indices], *stats
            )
        return pa.StructArray.from_arrays(list(result), ["score", "distance"])

    scored = assignments.withColumn(
        "measure", score_batch("labelling", "cluster", *VECTOR_COLUMNS)
    )
    quality = scored.groupBy("labelling", "cluster").agg(
        F.count("*").alias("area_count"),
        F.avg("measure.score").alias("silhouette"),
        F.sum("measure.distance").alias("inertia"),
    )
    return (
        quality.withColumnRenamed("labelling", labelling_col)
        if labelling_col
        else quality.drop("labelling")
    )


def _unpack_cluster_stats(means: list[Row]) -> tuple[Centres, np.ndarray, np.ndarray]:
    """Return the centroids, the cluster sizes and each cluster's mean squared distance to its centroid."""
    centroids = Centres.from_entries(
        (row.cluster, row.category, row.weight) for row in means
    )
    cluster_idx = np.searchsorted(centroids.clusters, [row.cluster for row in means])
    sizes = np.zeros(len(centroids.clusters))
    sizes[cluster_idx] = [row.size for row in means]
    return (
        centroids,
        sizes,
        np.bincount(cluster_idx, [row.scatter for row in means]) / sizes,
    )


def _compute_silhouette_scores(
    mixes: MixMatrix,
    clusters: np.ndarray,
    centroids: Centres,
    sizes: np.ndarray,
    variances: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's silhouette score and squared distance to its assigned centroid."""
    row_idx = np.arange(mixes.height)
    cluster_idx = np.searchsorted(centroids.clusters, clusters)
    centroid_distances = centroids.squared_distances(mixes)
    mean_distances = centroid_distances + variances
    intra_dist = (
        mean_distances[row_idx, cluster_idx]
        * sizes[cluster_idx]
        / np.maximum(sizes[cluster_idx] - 1, 1)
    )
    mean_distances[row_idx, cluster_idx] = np.inf
    inter_dist = mean_distances.min(axis=1)
    max_dist = np.maximum(intra_dist, inter_dist)
    is_defined = (sizes[cluster_idx] > 1) & np.isfinite(inter_dist) & (max_dist > TIE)
    return (
        np.divide(
            inter_dist - intra_dist,
            max_dist,
            out=np.zeros(mixes.height),
            where=is_defined,
        ),
        centroid_distances[row_idx, cluster_idx],
    )
