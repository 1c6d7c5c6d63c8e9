"""Anchor selection, which reduces the number of suffixes to sort when finding all long repeated substrings.

A seed is a fixed-length substring of a byte window, and the window's anchor (minimizer) is the seed with the lowest
hash (winnowing; Schleimer et al., 2003). The anchor depends only on the window's content, so identical windows have
the same anchor at the same offset, and adjacent windows usually share an anchor.
"""

import numpy as np
import pyarrow as pa

from areascope.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    run_start_mask,
    to_struct_array,
)
from areascope.llm.texts import to_bytes_and_offsets

# A run is `windows` consecutive windows, beginning at byte `start`, that share the anchor at `start + lead`.
# Consecutive identical runs in periodic text are run-length encoded, with `repeats` as the total count.
RUN_FIELDS = ("anchor", "start", "windows", "lead", "repeats")
RUNS_SCHEMA = f"array<struct<{', '.join(f'{name}: bigint' for name in RUN_FIELDS)}>>"

WINDOWS_PER_BLOCK = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15


class AnchorFinder:
    """Groups each text's sliding windows of `length` bytes into runs that share an anchor."""

    def __init__(self, length: int):
        self._length = length
        self._seed_length = (length + 3) // 4
        size = WINDOWS_PER_BLOCK + length
        self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64)
        ) * np.uint64(_HASH_BASE)
        self._places = np.arange(size, dtype=np.uint64)
        self._place_mask = np.uint64(2 ** size.bit_length() - 1)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_bytes_and_offsets(texts)
        runs_by_block = [np.empty((len(RUN_FIELDS), 0), np.int64)]
        for start in range(0, len(data) - self._length + 1, WINDOWS_PER_BLOCK):
            block_runs = self._runs(
                data[start : start + WINDOWS_PER_BLOCK + self._length - 1],
                offsets - start,
            )
            block_runs[RUN_FIELDS.index("start")] += start
            runs_by_block.append(block_runs)
        runs = dict(zip(RUN_FIELDS, np.concatenate(runs_by_block, axis=1)))
        text_idx = np.searchsorted(offsets, runs["start"], "right") - 1
        return to_list_array(
            text_idx,
            len(texts),
            to_struct_array(runs | {"start": runs["start"] - offsets[text_idx]}),
        )

    def _runs(self, block: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find the runs in a byte block with text boundaries at `offsets`. Return one array row per run field."""
        hashes = self._seed_hashes(block)
        sort_keys = (hashes & ~self._place_mask) | self._places[: len(hashes)]
        min_keys = _sliding_minimum(sort_keys, self._length - self._seed_length + 1)
        is_run_start = run_start_mask(min_keys)
        boundaries = np.concatenate([offsets, offsets - self._length + 1])
        is_run_start[
            boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]
        ] = True
        starts = np.flatnonzero(is_run_start)
        windows = np.diff(starts, append=len(is_run_start))
        is_within_text = (
            starts + self._length <= offsets[np.searchsorted(offsets, starts, "right")]
        )
        starts = starts[is_within_text]
        windows = windows[is_within_text]
        anchor_positions = (min_keys[starts] & self._place_mask).astype(np.int64)
        anchors = hashes[anchor_positions].view(np.int64)
        leads = anchor_positions - starts

        is_candidate = ~run_start_mask(
            anchors, windows, leads, np.searchsorted(offsets, starts, "right")
        )
        first_idx = np.flatnonzero(
            ~self._repeats_previous(block, starts, windows, is_candidate)
        )
        return np.vstack(
            [
                np.stack([anchors, starts, windows, leads])[:, first_idx],
                np.diff(first_idx, append=len(starts)),
            ]
        )

    def _seed_hashes(self, block: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * self._powers[: len(block)], out=prefix_sums[1:])
        scaled_hashes = (
            prefix_sums[self._seed_length :] - prefix_sums[: -self._seed_length]
        )
        return scaled_hashes * self._inverse_powers[: len(scaled_hashes)]

    def _repeats_previous(
        self,
        block: np.ndarray,
        starts: np.ndarray,
        windows: np.ndarray,
        is_candidate: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the candidate runs that are byte-identical to the preceding run."""
        is_repeat = np.zeros(len(starts), bool)
        for period in np.unique(windows[is_candidate]):
            run_idx = np.flatnonzero(is_candidate & (windows == period))
            mismatches = sizes_to_offsets(block[period:] != block[:-period])
            is_repeat[run_idx] = (
                mismatches[starts[run_idx] + self._length - 1]
                == mismatches[starts[run_idx] - period]
            )
        return is_repeat


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
