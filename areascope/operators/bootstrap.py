"""Estimate the stability of each mix's cluster assignment by refitting the model on bootstrap samples of venues.

The samples are never stored or shuffled. Each draw is a hash of the area, the refit and the draw index, so any
task can reproduce it. The refits share passes over the data, and each stops once it has converged.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.operators import kmeans
from areascope.operators.lloyd import (
    MAX_PASSES,
    FitResult,
    LloydRun,
    Stage,
    SummationStage,
    Sums,
    Vectors,
)
from areascope.operators.mixes import VECTOR_COLUMNS
from areascope.operators.vectors import Centres, MixMatrix, nearest_column
from areascope.runtime import materialize

_VENUE_LIST_COLUMNS = (*VECTOR_COLUMNS, "item_count", "hash")


def with_stability(
    mixes: DataFrame, key: str, centres: Centres, num_refits: int, seed: int
) -> DataFrame:
    """Add each mix's nearest `cluster` and its `stability`, the fraction of refits that assign the same cluster.

    In each refit, every area samples `item_count` of its own items with replacement. Lloyd's algorithm then runs on all
    resampled mixes, starting from the means of the original clusters, until no label changes. `key` identifies an area.
    """
    if num_refits < 1:
        raise ValueError("Make at least one refit.")
    hashed = mixes.withColumn("hash", F.xxhash64(key, F.lit(seed)))
    labelled = kmeans.with_cluster(hashed, centres).withColumn("kept", F.lit(0))
    if centres.clusters:
        _, means = kmeans.refine_centres(mixes, centres, max_passes=1)
        runner = kmeans.SparkPassRunner(hashed.select(*_VENUE_LIST_COLUMNS))
        initial_run = LloydRun(len(means.clusters), means)
        # Batch the refits so that their combined centres stay within the size limit for one model.
        batch_size = max(kmeans.MAX_MODEL_WEIGHTS // max(means.weights.size, 1), 1)
        for offset in range(0, num_refits, batch_size):
            stage = _RefitStage(
                dict.fromkeys(
                    range(offset, min(offset + batch_size, num_refits)), initial_run
                ),
                {},
            )
            while stage.models is None:
                stage = stage.advance(runner.summarise(stage))
            labelled = materialize(
                labelled.withColumn(
                    "kept", F.col("kept") + _count_stable_refits(stage.models)
                )
            )
    return labelled.select(
        *mixes.columns, "cluster", (F.col("kept") / num_refits).alias("stability")
    )


class VenueLists:
    """A batch of mixes expanded into their underlying item lists for resampling."""

    def __init__(
        self,
        categories: pa.Array,
        shares: pa.Array,
        item_counts: pa.Array,
        hashes: pa.Array,
    ):
        self._matrix = matrix = MixMatrix(categories, shares)
        self._hashes = hashes.to_numpy()
        sizes = item_counts.to_numpy().astype(np.int64)
        self._divisors = sizes[matrix.rows]
        counts = np.rint(matrix.values * self._divisors).astype(np.int64)
        self._starts = np.repeat(sizes.cumsum() - sizes, sizes)
        self._sizes = np.repeat(sizes, sizes).view(np.uint64)
        positions = np.arange(len(self._starts)) - self._starts
        self._seeds = _splitmix64(
            np.repeat(self._hashes, sizes).view(np.uint64) + positions.view(np.uint64)
        )
        # Map each item to its sparse matrix entry. Items without a category use a sentinel index past the last entry.
        self._entries = np.full(len(positions), len(counts))
        self._entries[positions < np.repeat(matrix.row_sums(counts), sizes)] = (
            np.repeat(np.arange(len(counts)), counts)
        )

    def redrawn(self, refit_id: int) -> Vectors:
        """Return the resampled mixes for the given refit."""
        uniform = (
            _splitmix64(self._seeds ^ _splitmix64(np.array([refit_id], np.uint64)))
            >> 32
        )
        sampled = self._entries[
            self._starts + (uniform * self._sizes >> 32).view(np.int64)
        ]
        shares = (
            np.bincount(sampled, minlength=len(self._divisors) + 1)[:-1]
            / self._divisors
        )
        return Vectors(
            self._matrix.with_values(shares), np.ones(self._matrix.height), self._hashes
        )


@dataclass(frozen=True)
class _RefitStage(SummationStage):
    """One Lloyd iteration for every refit that has not converged. Models are keyed by refit ID."""

    runs: dict[int, LloydRun]
    finished: dict[int, Centres]
    passes: int = 1

    def read(self, batch: pa.RecordBatch) -> VenueLists:
        return VenueLists(*(batch[name] for name in _VENUE_LIST_COLUMNS))

    def scan(self, venue_lists: VenueLists) -> list[Sums]:
        return [
            Sums.of(venue_lists.redrawn(refit_id), run.current, run.previous)
            for refit_id, run in self.runs.items()
        ]

    def advance(self, summary: list[Sums]) -> Stage:
        runs, finished = {}, dict(self.finished)
        for (refit_id, run), sums in zip(self.runs.items(), summary):
            if sums.moved and self.passes < MAX_PASSES:
                runs[refit_id] = LloydRun(run.k, sums.means(run.current), run.current)
            else:
                finished[refit_id] = run.current
        return (
            _RefitStage(runs, finished, self.passes + 1)
            if runs
            else FitResult(finished)
        )


def _count_stable_refits(models: dict[int, Centres]) -> Column:
    """Count the refits that assign the row's resampled mix to its original `cluster`."""

    @F.arrow_udf("bigint")
    def count_matches(
        clusters: pa.Array,
        categories: pa.Array,
        shares: pa.Array,
        item_counts: pa.Array,
        hashes: pa.Array,
    ) -> pa.Array:
        venue_lists = VenueLists(categories, shares, item_counts, hashes)
        match_counts = np.zeros(len(clusters), np.int64)
        for refit_id, centres in models.items():
            nearest = nearest_column(
                centres.squared_distances(venue_lists.redrawn(refit_id).matrix)
            )
            match_counts += np.array(centres.clusters)[nearest] == clusters.to_numpy()
        return pa.array(match_counts)

    return count_matches("cluster", *_VENUE_LIST_COLUMNS)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function (Steele, Lea and Flood, 2014)."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
