"""Lloyd's algorithm as passes over the data: per-task partial aggregates and the updates computed from them.

A fit is a sequence of stages. In each, `scan` aggregates a batch of vectors into a small summary, `merge` combines
two summaries, and `advance` builds the next stage from the summary of all vectors. The final stage has `models`.
"""

import pickle
from collections.abc import Iterable
from dataclasses import astuple, dataclass, replace
from functools import reduce
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from areascope.operators.vectors import TIE, Centres, MixMatrix, nearest_column

MAX_PASSES = 300
# Convergence thresholds: the maximum fraction of mixes reassigned, and the maximum centroid shift, in one pass.
CONVERGENCE_FRACTION = 0.002
CONVERGENCE_SHIFT = 0.005


class Vectors(NamedTuple):
    """A batch of deduplicated mixes, each with its occurrence count as a weight and a hash."""

    matrix: MixMatrix
    weights: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> "Vectors":
        return cls(
            MixMatrix.of(batch), batch["weight"].to_numpy(), batch["hash"].to_numpy()
        )

    def highest(self, scores: np.ndarray, count: int) -> list[tuple]:
        """Return (score, hash, entries) for the `count` vectors with the highest positive scores."""
        top_indices = np.lexsort((self.hashes, scores))[-count:]
        return [
            (scores[i], self.hashes[i], self.matrix.entries(i))
            for i in top_indices
            if scores[i] > 0
        ]


class Stage:
    """Base class for one pass over the data during a fit."""

    models: dict[int, Centres] | None = None

    def read(self, batch: pa.RecordBatch) -> Any:
        """Convert a record batch to the input format of `scan`."""
        return Vectors.of(batch)

    def scan(self, vectors: Vectors) -> Any:
        raise NotImplementedError

    def merge(self, left: Any, right: Any) -> Any:
        raise NotImplementedError

    def advance(self, summary: Any) -> "Stage":
        raise NotImplementedError

    def merge_all(self, summaries: Iterable) -> Any:
        """Merge all summaries into one, or return None if there are none."""
        summaries = iter(summaries)
        return reduce(self.merge, summaries, next(summaries, None))

    def pack(self, summary: Any) -> bytes:
        """Serialise a summary so that it can be deserialised without this library's classes."""
        return pickle.dumps(summary)

    def unpack(self, payload: bytes) -> Any:
        return pickle.loads(payload)


class FitResult(Stage):
    """The final stage of a fit, holding one model per k."""

    def __init__(self, models: dict[int, Centres]):
        self.models = models


@dataclass(frozen=True)
class Sums:
    """Aggregate statistics from assigning vectors to one set of centroids."""

    totals: Centres
    sizes: np.ndarray
    moved: float
    inertia: float
    farthest: list[tuple]

    @classmethod
    def of(
        cls, vectors: Vectors, current: Centres, previous: Centres | None = None
    ) -> "Sums":
        matrix, weights, _ = vectors
        distances = current.squared_distances(matrix)
        num_clusters = len(current.clusters)
        labels = nearest_column(distances)
        min_distances = distances.min(axis=1)
        reassigned = labels != (
            nearest_column(previous.squared_distances(matrix)) if previous else -1
        )
        totals = Centres(
            current.clusters,
            matrix.categories,
            matrix.totals(labels, weights, num_clusters),
        )
        sizes = np.bincount(labels, weights, num_clusters)
        return cls(
            totals,
            sizes,
            weights @ reassigned,
            weights @ min_distances,
            vectors.highest(min_distances.round(11), 1),
        )

    def __add__(self, other: "Sums") -> "Sums":
        categories = sorted({*self.totals.categories, *other.totals.categories})
        return Sums(
            Centres(
                self.totals.clusters,
                categories,
                self.totals.over(categories) + other.totals.over(categories),
            ),
            self.sizes + other.sizes,
            self.moved + other.moved,
            self.inertia + other.inertia,
            sorted(self.farthest + other.farthest)[-1:],
        )

    def means(self, current: Centres, reseed: bool = False) -> Centres:
        """Return the mean of each cluster.

        Empty clusters keep their centroid. With `reseed`, the first empty one is reset to the farthest vector.
        """
        categories = sorted({*current.categories, *self.totals.categories})
        sizes = self.sizes[:, None]
        weights = np.divide(
            self.totals.over(categories),
            sizes,
            out=current.over(categories),
            where=sizes > 0,
        )
        if reseed and self.farthest and not sizes.all():
            weights[sizes.argmin()] = Centres.from_vectors([self.farthest[0][2]]).over(
                categories
            )
        return Centres(current.clusters, categories, weights)


class SummationStage(Stage):
    """A stage whose summary is a list of `Sums`."""

    def merge(self, left: list[Sums], right: list[Sums]) -> list[Sums]:
        return [a + b for a, b in zip(left, right)]

    def pack(self, summary: list[Sums]) -> bytes:
        return pickle.dumps(list(map(astuple, summary)))

    def unpack(self, payload: bytes) -> list[Sums]:
        return [
            Sums(Centres(*totals), *other_fields)
            for totals, *other_fields in pickle.loads(payload)
        ]


@dataclass(frozen=True)
class LloydRun:
    """The state of one k-means run: the centroids to evaluate next and those from the previous pass."""

    k: int
    current: Centres
    previous: Centres | None = None


@dataclass(frozen=True)
class LloydStage(SummationStage):
    """One Lloyd iteration over all vectors for several runs. For each k, the half with the lowest inertia continues."""

    runs: list[LloydRun]
    finished: dict[int, Centres]
    passes: int = 1

    def scan(self, vectors: Vectors) -> list[Sums]:
        return [Sums.of(vectors, run.current, run.previous) for run in self.runs]

    def advance(self, summary: list[Sums]) -> Stage:
        runs, finished = [], dict(self.finished)
        for k, results in groupby(zip(self.runs, summary), lambda result: result[0].k):
            # Compare in single precision so that the merge order of task results does not affect the ranking.
            ranked = sorted(
                results, key=lambda result: np.float32(result[1].inertia + 1e-6)
            )
            if _has_converged(*ranked[0]) or self.passes >= MAX_PASSES:
                finished[k] = ranked[0][0].current
            else:
                best_runs = ranked[: (len(ranked) + 1) // 2]
                runs += [
                    LloydRun(k, sums.means(run.current, reseed=True), run.current)
                    for run, sums in best_runs
                ]
        return (
            replace(self, runs=runs, finished=finished, passes=self.passes + 1)
            if runs
            else FitResult(finished)
        )


def _has_converged(run: LloydRun, sums: Sums) -> bool:
    means = sums.means(run.current)
    max_shift = np.linalg.norm(
        means.weights - run.current.over(means.categories), axis=1
    ).max()
    is_stable = (
        max_shift <= CONVERGENCE_SHIFT
        and sums.moved <= CONVERGENCE_FRACTION * sums.sizes.sum()
    )
    return sums.sizes.all() and (is_stable or max_shift**2 <= TIE)
