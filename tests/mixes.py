"""Dense venue category vectors and NumPy reference implementations of the metrics computed from them."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.operators.mixes import with_mix
from tests.support import run_reference_sql, rows

Area = Sequence[str | None]


def generate_areas(seed: int, count: int) -> list[Area]:
    """Sample each area's venue categories from one of four category distributions."""
    rng = np.random.default_rng(seed)
    categories = np.array([*(f"c{i}" for i in range(12)), None])
    distributions = rng.dirichlet(np.full(len(categories), 0.3), 4)
    return [
        rng.choice(
            categories, rng.integers(1, 30), p=distributions[area_index % 4]
        ).tolist()
        for area_index in range(count)
    ]


def make_category_mix_df(
    spark: SparkSession, areas: Sequence[Area], **columns: Sequence
) -> DataFrame:
    """Build a DataFrame of category mixes keyed by a zero-based `code`, with any extra columns."""
    areas_df = spark.createDataFrame(
        list(zip(range(len(areas)), areas, *columns.values())),
        ["code", "items", *columns],
    )
    return with_mix(areas_df, F.col("items")).drop("items")


def compute_share_vectors(areas: Sequence[Area]) -> np.ndarray:
    categories = sorted({category for area in areas for category in area} - {None})
    return np.array(
        [
            [area.count(category) / len(area) for category in categories]
            for area in areas
        ]
    )


def load_share_vectors(
    data_dir: str, query_name: str = "nearby_venues"
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted postal codes and their share vectors from a reference query with one row per area and venue."""
    categories_by_code = {}
    for code, category in rows(
        run_reference_sql(data_dir, query_name), "postal_code", "category"
    ):
        categories_by_code.setdefault(code, []).append(category)
    return np.array(list(categories_by_code)), compute_share_vectors(
        list(categories_by_code.values())
    )


def squared_distances(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [((vectors - target) ** 2).sum(axis=1) for target in targets]
    )


def squared_distances_to_centroids(
    vectors: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    return squared_distances(
        vectors,
        np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        ),
    )


def inertia(vectors: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        vectors[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def best_inertia(vectors: np.ndarray, k: int) -> float:
    """Return the lowest inertia across ten standard k-means++ runs."""
    rng, inertias = np.random.default_rng(99), []
    for _ in range(10):
        centroids = [rng.choice(vectors)]
        while (
            len(centroids) < k
            and (
                min_sq_distances := squared_distances(vectors, centroids).min(axis=1)
            ).any()
        ):
            centroids.append(
                rng.choice(vectors, p=min_sq_distances / min_sq_distances.sum())
            )
        labels = None
        new_labels = squared_distances(vectors, centroids).argmin(axis=1)
        while not np.array_equal(labels, new_labels):
            labels = new_labels
            new_labels = squared_distances_to_centroids(vectors, new_labels).argmin(
                axis=1
            )
        inertias.append(inertia(vectors, labels))
    return min(inertias)


def assert_good_clustering(
    vectors: np.ndarray, labels: Sequence[int], k: int, slack: float = 1.05
) -> None:
    """Assert that the labels form a valid k-means clustering with low inertia.

    No expected cluster may be empty, identical vectors must share a label, at least 98% of vectors must be
    assigned to their nearest centroid, and inertia must be within a factor of `slack` of the reference fit.
    """
    labels = np.array(labels)
    distinct_count = len(np.unique(vectors, axis=0))
    assert sorted(set(labels)) == list(range(min(k, distinct_count)))
    assert len(np.unique(np.column_stack([vectors, labels]), axis=0)) == distinct_count
    assert (
        squared_distances_to_centroids(vectors, labels).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert inertia(vectors, labels) <= slack * best_inertia(vectors, k) + 1e-12


def mean_silhouette(vectors: np.ndarray, labels: np.ndarray) -> float:
    distances = squared_distances(vectors, vectors)
    scores = []
    for row, label in zip(distances, labels):
        intra_distance = row[labels == label].sum() / max(
            (labels == label).sum() - 1, 1
        )
        inter_distance = min(
            row[labels == other_label].mean() for other_label in set(labels) - {label}
        )
        scores.append(
            (inter_distance - intra_distance) / max(intra_distance, inter_distance)
            if (labels == label).sum() > 1
            else 0
        )
    return float(np.mean(scores))
