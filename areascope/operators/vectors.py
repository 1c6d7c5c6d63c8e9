"""Sparse matrix and centroid types for processing batches of category mix vectors within a task."""

from collections.abc import Iterable, Sequence
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Squared distances within this tolerance are treated as equal. Ties go to the lowest cluster id.
TIE = 1e-12
# At a density of 1 / _DENSE_FROM or more, a dense matrix product is faster and gives the same result.
_DENSE_FROM = 32


class MixMatrix:
    """A batch of mix vectors in sparse coordinate (COO) format, with columns only for the categories in the batch."""

    def __init__(
        self, categories: pa.Array | pa.ChunkedArray, shares: pa.Array | pa.ChunkedArray
    ):
        flat_categories = pc.list_flatten(categories)
        vocabulary = pc.unique(flat_categories).sort()
        self.categories = vocabulary.to_pylist()
        self.height = len(categories)
        self.rows = np.repeat(
            np.arange(self.height), pc.list_value_length(categories).to_numpy()
        )
        self.columns = pc.index_in(flat_categories, vocabulary).to_numpy()
        self.values = pc.list_flatten(shares).to_numpy()
        self._dense = None

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch) -> "MixMatrix":
        return cls(table["categories"], table["shares"])

    def with_values(self, values: np.ndarray) -> "MixMatrix":
        """Return a copy with the same sparsity pattern and new values."""
        result = copy(self)
        result.values, result._dense = values, None
        return result

    def dense(self) -> np.ndarray:
        if self._dense is None:
            self._dense = np.zeros((self.height, len(self.categories)))
            self._dense[self.rows, self.columns] = self.values
        return self._dense

    def entries(self, row: int) -> list[tuple[str, float]]:
        """Return one row as (category, share) pairs."""
        row_slice = slice(*np.searchsorted(self.rows, [row, row + 1]))
        return list(
            zip(
                (self.categories[column] for column in self.columns[row_slice]),
                self.values[row_slice].tolist(),
            )
        )

    def over(self, categories: Sequence[str], rows: np.ndarray) -> np.ndarray:
        """Return the selected rows as a dense matrix with columns reindexed to `categories`."""
        return _reindex_columns(self.dense()[rows], self.categories, categories)

    def products(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row with each row of `vectors`."""
        if self.height * len(self.categories) <= _DENSE_FROM * len(self.values):
            return self.dense() @ vectors.T
        return np.column_stack(
            [self.row_sums(self.values * vector[self.columns]) for vector in vectors]
        )

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by row, given one value per stored entry."""
        return np.bincount(self.rows, values, self.height)

    def totals(
        self, labels: np.ndarray, weights: np.ndarray, num_labels: int
    ) -> np.ndarray:
        """Compute the weighted sum of the rows assigned to each of `num_labels` labels."""
        num_columns = len(self.categories)
        flat_indices = labels[self.rows] * num_columns + self.columns
        return np.bincount(
            flat_indices, self.values * weights[self.rows], num_labels * num_columns
        ).reshape(num_labels, num_columns)


@dataclass(frozen=True, eq=False)
class Centres:
    """Cluster centroids. `weights` has one row per cluster, in ascending id order, and one column per category."""

    clusters: list[int]
    categories: list[str]
    weights: np.ndarray

    @classmethod
    def from_entries(
        cls, entries: Iterable[tuple[int, str | None, float]]
    ) -> "Centres":
        """Build centroids from (cluster, category, weight) entries. A None category only registers the cluster."""
        entries = list(entries)
        clusters = sorted({cluster for cluster, _, _ in entries})
        categories = sorted(
            {category for _, category, _ in entries if category is not None}
        )
        row_index = _index_by_value(clusters)
        column_index = _index_by_value(categories)
        weights = np.zeros((len(clusters), len(categories)))
        for cluster, category, weight in entries:
            if category is not None:
                weights[row_index[cluster], column_index[category]] = weight
        return cls(clusters, categories, np.where(np.isfinite(weights), weights, 0))

    @classmethod
    def from_vectors(cls, vectors: Iterable[Sequence[tuple[str, float]]]) -> "Centres":
        """Build one centroid per list of (category, weight) pairs, with cluster ids starting at 0."""
        return cls.from_entries(
            (cluster, *entry)
            for cluster, vector in enumerate(vectors)
            for entry in [(None, 0.0), *vector]
        )

    def entries(self) -> list[tuple[int, str | None, float]]:
        """Return every coordinate as (cluster, category, weight), including zeros."""
        if not self.categories:
            return [(cluster, None, 0.0) for cluster in self.clusters]
        return [
            (cluster, category, weight)
            for cluster, weights in zip(self.clusters, self.weights.tolist())
            for category, weight in zip(self.categories, weights)
        ]

    def over(self, categories: Sequence[str]) -> np.ndarray:
        """Return the weights reindexed to `categories`, filling unknown categories with 0."""
        return _reindex_columns(self.weights, self.categories, categories)

    def squared_distances(self, mixes: MixMatrix) -> np.ndarray:
        """Return squared distances of shape (vectors, centroids), computed over the union of their categories."""
        squared_norms = mixes.row_sums(mixes.values**2)[:, None] + (
            self.weights**2
        ).sum(axis=1)
        return np.maximum(
            squared_norms - 2 * mixes.products(self.over(mixes.categories)), 0
        )


def nearest_column(squared_distances: np.ndarray) -> np.ndarray:
    """Return, for each row, the index of the first column within `TIE` of the minimum distance."""
    return (
        squared_distances <= squared_distances.min(axis=1, keepdims=True) + TIE
    ).argmax(axis=1)


def _reindex_columns(
    matrix: np.ndarray, source_columns: Sequence[str], target_columns: Sequence[str]
) -> np.ndarray:
    column_index = _index_by_value(source_columns)
    padded = np.column_stack([matrix, np.zeros(len(matrix))])
    return padded[:, [column_index.get(category, -1) for category in target_columns]]


def _index_by_value(values: Sequence) -> dict:
    return {value: index for index, value in enumerate(values)}
