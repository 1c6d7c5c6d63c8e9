"""Align two tokenizations of the same bytes using a galloping intersection of their token end offsets."""

from dataclasses import dataclass

import numpy as np

from areascope.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)

# Search targets are split into lanes of this size, so vectorization stays effective when text lengths are skewed.
LANE = 32


@dataclass(frozen=True)
class Tokens:
    """Concatenated tokens of multiple texts: token `ids`, end byte offsets (`ends`) and per-text `bounds`."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)


@dataclass(frozen=True)
class TokenPairs:
    """Sorted pairs of token indices into tokenizations `a` and `b`, with the `bounds` of each text's pairs."""

    a: np.ndarray
    b: np.ndarray
    bounds: np.ndarray


def align_by_offsets(a: Tokens, b: Tokens) -> tuple[TokenPairs, TokenPairs]:
    """Return the token pairs that share an end offset (group boundaries) and the pairs whose byte ranges overlap.

    For each text, the shorter list of end offsets probes the longer one. A token's overlap range starts at the rank
    of the previous end offset (plus one if both lists contain that offset) and ends at the rank of its own.
    """
    ends = np.concatenate([a.ends, b.ends])
    b_bounds = b.bounds + len(a.ends)
    a_is_probe = a.counts <= b.counts
    counts = np.minimum(a.counts, b.counts)
    probe_idx = concat_ranges(
        np.where(a_is_probe, a.bounds[:-1], b_bounds[:-1]), counts
    )
    first_idx = np.where(a_is_probe, b_bounds[:-1], a.bounds[:-1])
    last_idx = first_idx + np.maximum(a.counts, b.counts) - 1
    targets = ends[probe_idx]
    bounds = sizes_to_offsets(counts)
    ranks = galloping_search(targets, counts, ends, first_idx, last_idx)
    is_common = ends[ranks] == targets

    overlap_starts = np.roll(ranks + is_common, 1)
    overlap_starts[bounds[:-1][counts > 0]] = first_idx[counts > 0]
    overlap_counts = ranks - overlap_starts + 1

    def build_pairs(
        probes: np.ndarray, matches: np.ndarray, pair_counts: np.ndarray
    ) -> TokenPairs:
        return TokenPairs(
            np.minimum(probes, matches),
            np.maximum(probes, matches) - len(a.ends),
            sizes_to_offsets(pair_counts)[bounds],
        )

    return (
        build_pairs(probe_idx[is_common], ranks[is_common], is_common),
        build_pairs(
            np.repeat(probe_idx, overlap_counts),
            concat_ranges(overlap_starts, overlap_counts),
            overlap_counts,
        ),
    )


def galloping_search(
    targets: np.ndarray,
    counts: np.ndarray,
    values: np.ndarray,
    first_idx: np.ndarray,
    last_idx: np.ndarray,
) -> np.ndarray:
    """Return the lower bound of each target: the index of the first value greater than or equal to it.

    `targets` concatenates ascending lists with lengths `counts`. List i is looked up in the ascending `values` from
    `first_idx[i]` to `last_idx[i]` inclusive, and none of its targets may exceed the last value of that range.
    Each search resumes from the previous result in its lane.
    """
    lane_counts = -(-counts // LANE)
    bounds = sizes_to_offsets(counts)
    list_idx = sizes_to_parent_indices(lane_counts)
    cursor = bounds[list_idx] + LANE * concat_ranges(
        np.zeros_like(lane_counts), lane_counts
    )
    stop = bounds[list_idx + 1]
    low = first_idx[list_idx]
    last = last_idx[list_idx]
    ranks = np.empty(len(targets), np.int64)
    for _ in range(LANE):
        ranks[cursor] = low = _first_at_least(values, targets[cursor], low, last)
        active = np.flatnonzero(cursor + 1 < stop)
        cursor = cursor[active] + 1
        stop = stop[active]
        low = low[active]
        last = last[active]
    return ranks


def _first_at_least(
    values: np.ndarray, targets: np.ndarray, low: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Bracket each target by exponential search from `low`, then binary search that range for its lower bound."""
    low, high, step = low.copy(), low.copy(), 1
    unbracketed = np.flatnonzero(values[high] < targets)
    while len(unbracketed):
        low[unbracketed] = high[unbracketed] + 1
        high[unbracketed] = next_high = np.minimum(
            high[unbracketed] + step, last[unbracketed]
        )
        unbracketed = unbracketed[values[next_high] < targets[unbracketed]]
        step = 2 * step
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        is_below = values[mid] < targets[active]
        low[active[is_below]], high[active[~is_below]] = (
            mid[is_below] + 1,
            mid[~is_below],
        )
        active = active[low[active] < high[active]]
    return low
