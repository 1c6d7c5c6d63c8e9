"""Search corpus shards for matches against a block of benchmark items.

A test suffix can only match where its seed (its first window of words) occurs, so each shard is prefiltered by
looking up its windows in the seed hashes. Only words covered by a hit are indexed in the suffix array, and only
suffixes with a seed hit are searched. The prefilter has no false negatives and makes the cost per shard scale with
shard size rather than benchmark size. A passage shared by many items is matched once per occurrence, and its items
are listed once per text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from areascope.llm.arrays import (
    sizes_to_offsets,
    range_coverage_mask,
    to_list_array,
    run_start_mask,
    sizes_to_parent_indices,
    concat_ranges,
    to_struct_array,
)
from areascope.llm.suffix_array import SuffixArray
from areascope.llm.words import LOWER_CASE_NO_PUNCTUATION_TABLE, Words

# Maps item text (words joined by spaces) to the IDs of the items with that text.
BenchmarkBlock = dict[bytes, set[str]]

SEARCH_RESULT_SCHEMA = (
    "n_words bigint, matches array<struct<start: bigint, words: bigint, item_id: string, item_start: bigint>>, "
    "item_ids array<string>"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Minimum number of slots per seed in the hash prefix table.
_PLACES_PER_SEED = 8


class BenchmarkSearch:
    """Finds benchmark matches in a shard, returning one `SEARCH_RESULT_SCHEMA` struct per text."""

    def __init__(self, block: BenchmarkBlock, window: int):
        items = sorted((sorted(ids), text) for text, ids in block.items())
        self._ids = pa.array([ids for ids, _ in items], pa.list_(pa.string()))
        self._first_ids = pa.array(
            [min(ids, default=None) for ids, _ in items], pa.string()
        )
        words = Words.of(pa.array([text for _, text in items], pa.string()))
        self._vocabulary = words.vocabulary
        self._test, self._item_starts = _append_terminators(
            words.codes + 1, words.bounds
        )
        self._items = sizes_to_parent_indices(words.counts + 1)
        self._min_words = np.minimum(words.counts, window)
        self._depth = words.counts.max(initial=0)
        self._widths = set(self._min_words.tolist()) - {0}

        suffixes = concat_ranges(
            self._item_starts, (words.counts - self._min_words + 1) * (words.counts > 0)
        )
        seed_hashes = np.zeros(len(suffixes), np.uint64)
        widths = self._min_words[self._items[suffixes]]
        for width, hashes in _window_hashes(self._test, self._widths):
            seed_hashes[widths == width] = hashes[suffixes[widths == width]]
        sort_order = np.argsort(seed_hashes)
        self._seeds = seed_hashes[sort_order]
        self._suffixes = suffixes[sort_order]
        prefix_bits = (_PLACES_PER_SEED * len(seed_hashes) + 2**16).bit_length()
        self._shift = np.uint64(64 - prefix_bits)
        self._has_prefix = np.zeros(2**prefix_bits, bool)
        self._has_prefix[seed_hashes >> self._shift] = True

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts, LOWER_CASE_NO_PUNCTUATION_TABLE)
        codes, doc_starts = _append_terminators(
            self._codes_of(words.vocabulary)[words.codes], words.bounds
        )
        is_hit, suffixes = self._seeded(codes)
        suffix_array = SuffixArray(codes * is_hit, self._depth)
        suffix_items = self._items[suffixes]
        raw_matches, seed_ranges = suffix_array.search(
            self._test, suffixes, self._min_words[suffix_items]
        )
        (shard_positions, lengths, test_positions), pos_to_text = (
            raw_matches.T,
            sizes_to_parent_indices(words.counts + 1),
        )
        item_idx = self._items[test_positions]
        text_idx = pos_to_text[shard_positions]
        matches = {
            "start": shard_positions - doc_starts[text_idx],
            "words": lengths,
            "item_id": self._first_ids.take(item_idx),
            "item_start": test_positions - self._item_starts[item_idx],
        }
        return to_struct_array(
            {
                "n_words": words.counts,
                "matches": to_list_array(
                    text_idx, len(texts), to_struct_array(matches)
                ),
                "item_ids": self._ids_per_text(
                    *_match_texts_to_items(
                        suffix_items, seed_ranges, pos_to_text[suffix_array.order]
                    ),
                    len(texts)
                ),
            }
        )

    def _codes_of(self, vocabulary: pa.Array) -> np.ndarray:
        """Map each word to its code in the block. Out-of-vocabulary words get 0, which terminates a suffix."""
        indices = pc.index_in(self._vocabulary, vocabulary).fill_null(-1).to_numpy()
        codes = np.zeros(len(vocabulary), np.int64)
        codes[indices[indices >= 0]] = np.flatnonzero(indices >= 0) + 1
        return codes

    def _seeded(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of shard words in windows that match a seed hash, and the test suffixes with those seeds."""
        hits = [np.empty((3, 0), np.int64)]
        for width, hashes in _window_hashes(codes, self._widths):
            starts = np.flatnonzero(
                self._has_prefix[(hashes >> self._shift).view(np.int64)]
            )
            seed_idx = np.searchsorted(self._seeds, hashes[starts]).clip(
                max=len(self._seeds) - 1
            )
            hits.append(
                np.stack([starts, starts + width, seed_idx])[
                    :, self._seeds[seed_idx] == hashes[starts]
                ]
            )
        starts, stops, seed_idx = np.concatenate(hits, axis=1)
        first_idx = np.unique(seed_idx)
        hit_idx = concat_ranges(
            first_idx,
            np.searchsorted(self._seeds, self._seeds[first_idx], "right") - first_idx,
        )
        return range_coverage_mask(starts, stops, len(codes)), self._suffixes[hit_idx]

    def _ids_per_text(
        self, text_idx: np.ndarray, item_idx: np.ndarray, num_texts: int
    ) -> pa.ListArray:
        item_ids = self._ids.take(item_idx)
        offsets = item_ids.offsets.to_numpy()[
            sizes_to_offsets(np.bincount(text_idx, minlength=num_texts))
        ]
        return pa.ListArray.from_arrays(offsets, item_ids.values)


def _match_texts_to_items(
    suffix_items: np.ndarray, seed_ranges: np.ndarray, rank_to_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text, item) matches, given each suffix's item and suffix array range.

    Ranges with the same set of items, such as all windows of a shared passage, are grouped and expanded once per text.
    """
    packed_ranges, range_idx = np.unique(
        seed_ranges[0] << 32 | seed_ranges[1], return_inverse=True
    )
    low, high = np.divmod(packed_ranges, 1 << 32)
    range_idx, item_idx = _distinct_pairs(range_idx, suffix_items)
    sizes = np.bincount(range_idx)
    offsets = sizes_to_offsets(sizes)
    buffers = [None, pa.py_buffer(offsets * item_idx.itemsize), pa.py_buffer(item_idx)]
    item_sets = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)
    groups = pc.index_in(item_sets, item_sets).to_numpy()
    text_idx, groups = _distinct_pairs(
        rank_to_text[concat_ranges(low, high - low)], groups.repeat(high - low)
    )
    return _distinct_pairs(
        text_idx.repeat(sizes[groups]),
        item_idx[concat_ranges(offsets[groups], sizes[groups])],
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first << 32 | second)
    return np.divmod(pairs[run_start_mask(pairs)], 1 << 32)


def _window_hashes(
    codes: np.ndarray, widths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the hashes of all sliding windows of that width."""
    values = codes.astype(np.uint64) + np.uint64(1)
    hashes = np.zeros(len(codes) + 1, np.uint64)
    for width in range(1, max(widths, default=0) + 1):
        hashes = (hashes[:-1] + values[width - 1 :]) * _HASH_MULTIPLIER
        if width in widths:
            yield width, hashes


def _append_terminators(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a 0 terminator after each text and return the new codes and start offsets."""
    return np.insert(codes, offsets[1:], 0), offsets[:-1] + np.arange(len(offsets) - 1)
