"""Initialize k-means centroids from the full dataset with k-means|| (Bahmani et al., 2012).

Each round samples candidates in proportion to their squared distance from the nearest existing candidate, so a small
but distant cluster is found however large the dataset is. A final pass moves each candidate to the mean of its
assigned vectors and weights it by their count. Clustering these weighted means gives the initial centroids.

Sampling is based on a hash of each vector, so it does not depend on row order or partitioning.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascope.operators.lloyd import (
    MAX_PASSES,
    LloydStage,
    LloydRun,
    Stage,
    SummationStage,
    Sums,
    Vectors,
)
from areascope.operators.mixes import VECTOR_COLUMNS
from areascope.operators.vectors import TIE, Centres, nearest_column

ROUNDS = 3
DRAWS_PER_CLUSTER = 12
# The candidates are clustered NUM_TRIALS times. The best NUM_STARTS distinct results seed runs on the full dataset.
NUM_TRIALS = 24
NUM_STARTS = 8


def distinct_vectors(mixes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate vectors within each group, adding the occurrence count as `weight` and the vector's `hash`."""
    return (
        mixes.groupBy(*by, *VECTOR_COLUMNS)
        .agg(F.count("*").alias("weight"))
        .withColumn("hash", F.xxhash64(*VECTOR_COLUMNS))
    )


def create_initial_stage(ks: Sequence[int], seed: int) -> Stage:
    """Create the first stage of a fit that trains one model for each k in `ks`."""
    if min(ks) < 1:
        raise ValueError("k must be at least 1.")
    return _CandidateSamplingStage(sorted(set(ks)), seed, [], ROUNDS)


@dataclass(frozen=True)
class _CandidateSamplingStage(Stage):
    ks: list[int]
    seed: int
    drawn: list[list[tuple[str, float]]]
    rounds_left: int

    def scan(self, vectors: Vectors) -> list[tuple]:
        min_distances = (
            Centres.from_vectors(self.drawn)
            .squared_distances(vectors.matrix)
            .min(axis=1)
            if self.drawn
            else 1
        )
        hash_multiplier = (
            np.random.default_rng([self.seed, self.rounds_left]).integers(
                2**64, dtype=np.uint64
            )
            | 1
        )
        uniform = (
            (vectors.hashes.view(np.uint64) * hash_multiplier >> 12) + 0.5
        ) / 2**52
        # Weighted sampling: keep the highest ratios of weight to an exponential variate (Efraimidis and Spirakis, 2006).
        return vectors.highest(
            vectors.weights * min_distances * (min_distances > TIE) / -np.log(uniform),
            self._draws,
        )

    def merge(self, first: list[tuple], second: list[tuple]) -> list[tuple]:
        return sorted(first + second)[-self._draws :]

    def advance(self, summary: list[tuple]) -> Stage:
        candidates = self.drawn + [entries for _, _, entries in summary]
        if self.rounds_left > 1:
            return replace(self, drawn=candidates, rounds_left=self.rounds_left - 1)
        return _CandidateWeightingStage(
            self.ks, self.seed, Centres.from_vectors(candidates)
        )

    @property
    def _draws(self) -> int:
        return DRAWS_PER_CLUSTER * max(self.ks)


@dataclass(frozen=True)
class _CandidateWeightingStage(SummationStage):
    ks: list[int]
    seed: int
    candidates: Centres

    def scan(self, vectors: Vectors) -> list[Sums]:
        return [Sums.of(vectors, self.candidates)]

    def advance(self, summary: list[Sums]) -> Stage:
        (sums,) = summary
        means = sums.means(self.candidates)
        non_empty = sums.sizes > 0
        # Round away floating-point noise that depends on the summation order.
        points = means.weights[non_empty].round(10)
        weights = sums.sizes[non_empty]
        runs = [
            LloydRun(
                k, Centres(list(range(len(centroids))), means.categories, centroids)
            )
            for k in self.ks
            for centroids in _starts(points, weights, k, self.seed)
        ]
        return LloydStage(runs, {})


def _starts(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> list[np.ndarray]:
    """Return the distinct centroid sets with the lowest weighted inertia, each of size min(k, number of points)."""
    rng = np.random.default_rng(seed)
    squared_norms = (points**2).sum(axis=1)[:, None]

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.maximum(
            squared_norms - 2 * (points @ centroids.T) + (centroids**2).sum(axis=1), 0
        )

    def init_centroids() -> np.ndarray:
        """Choose initial centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
        selected = []
        min_distances = np.full((len(points), 1), np.inf)
        sampling_weights = weights
        while len(selected) < k and sampling_weights.any():
            samples = rng.random(2 + int(math.log(k)) if selected else 1)
            candidates = np.searchsorted(
                np.cumsum(sampling_weights)[:-1],
                samples * sampling_weights.sum(),
                side="right",
            )
            candidate_distances = np.minimum(
                min_distances, squared_distances(points[candidates])
            )
            best = (weights @ candidate_distances).argmin()
            selected.append(candidates[best])
            min_distances = candidate_distances[:, [best]]
            sampling_weights = np.where(
                min_distances[:, 0] > TIE, weights * min_distances[:, 0], 0
            )
        return points[selected]

    def run_lloyd(centroids: np.ndarray) -> np.ndarray:
        labels = None
        for _ in range(MAX_PASSES):
            previous_labels = labels
            labels = nearest_column(squared_distances(centroids))
            if np.array_equal(previous_labels, labels):
                break
            member_weights = (labels == np.arange(len(centroids))[:, None]) * weights
            sizes = member_weights.sum(axis=1, keepdims=True)
            np.divide(member_weights @ points, sizes, out=centroids, where=sizes > 0)
        return centroids

    trials = [run_lloyd(init_centroids()) for _ in range(NUM_TRIALS)]
    by_inertia = {
        round(
            weights @ squared_distances(centroids).min(axis=1) / weights.sum(), 10
        ): centroids
        for centroids in trials
    }
    return [by_inertia[inertia] for inertia in sorted(by_inertia)[:NUM_STARTS]]
