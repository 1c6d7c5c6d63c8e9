"""Suffix sorting by merge sort, using prefix hashes to compare two suffixes in logarithmic time."""

import random
from collections.abc import Iterable, Iterator
from itertools import accumulate, repeat

import numpy as np

from areascope.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    sizes_to_parent_indices,
)

# Prime modulus. The hashes themselves are not reduced by it, which cannot introduce extra collisions.
MODULUS = 2**40 - 87


class HashedSuffixes:
    """Suffixes stored as the rows of a matrix of positive symbols, each padded with at least one 0."""

    def __init__(self, symbols: np.ndarray, base: int):
        self._width = symbols.shape[1]
        powers = accumulate(
            repeat(base, self._width), lambda power, factor: power * factor % MODULUS
        )
        terms = symbols * np.fromiter(powers, np.uint64)
        self._symbols = symbols.ravel()
        self._hashes = np.cumsum(terms, axis=1, out=terms).ravel()

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the first column where each row pair's prefix hashes differ, or the last column if none do."""
        pos = left * self._width
        row_offset = (right - left) * self._width
        remaining = self._width
        while remaining > 1:
            half = remaining // 2
            probe = pos + (half - 1)
            pos += half * (self._hashes[probe] == self._hashes[probe + row_offset])
            remaining -= half
        return pos - left * self._width

    def is_less(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each `left` row sorts before the corresponding `right` row."""
        column = self.common_extension(left, right)
        return (
            self._symbols[left * self._width + column]
            < self._symbols[right * self._width + column]
        )

    def merge_sort(self, group_sizes: np.ndarray) -> np.ndarray:
        """Return the row indices that sort each contiguous group. All merges at a level are vectorized together."""
        groups = sizes_to_parent_indices(group_sizes)
        positions = np.arange(len(groups))
        pos_in_group = positions - sizes_to_offsets(group_sizes)[groups]
        order = positions
        run_length = 1
        while run_length < group_sizes.max(initial=0):
            in_right_run = pos_in_group & run_length != 0
            right_rows = order[in_right_run]
            pos_in_run = pos_in_group[in_right_run] % run_length
            # For each row of a right run, binary search the left run (always full) for the first greater row.
            insert_pos = positions[in_right_run] - pos_in_run - run_length
            step = run_length
            while step := step // 2:
                insert_pos += step * ~self.is_less(
                    right_rows, order[insert_pos + step - 1]
                )
            insert_pos += ~self.is_less(right_rows, order[insert_pos])
            merged = np.full_like(order, -1)
            merged[insert_pos + pos_in_run] = right_rows
            merged[merged < 0] = order[~in_right_run]
            order, run_length = merged, 2 * run_length
        return order


def sort_suffixes(
    symbols: np.ndarray, group_sizes: np.ndarray, bases: Iterable[int] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) array of each group.

    The first entry of a group has an LCP of -1. Both results are exact: adjacent suffixes are verified symbol by
    symbol, and if a hash collision left any out of order, the sort is retried with the next value in `bases`.
    """
    is_group_start = run_start_mask(sizes_to_parent_indices(group_sizes))
    rows = np.arange(len(symbols))
    for base in bases or _random_bases():
        order = HashedSuffixes(symbols, base).merge_sort(group_sizes)
        current = symbols[order]
        previous = symbols[np.roll(order, 1)]
        lcp = ((current != previous) | (current == 0)).argmax(axis=1)
        if np.all(is_group_start | (previous[rows, lcp] <= current[rows, lcp])):
            return order, np.where(is_group_start, -1, lcp)
    raise ArithmeticError("Every base led to a hash collision.")


def _random_bases() -> Iterator[int]:
    rng = random.Random(0)
    while True:
        yield rng.randrange(2**16, MODULUS)
