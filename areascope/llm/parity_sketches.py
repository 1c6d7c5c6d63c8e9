"""Parity sketches for sets of word shingles.

A sketch is an array of buckets, and each shingle is XORed into one bucket. Shingles common to two sets cancel out,
so the number of differing buckets is a lower bound on the size of their symmetric difference. Sketches with 64-bit
buckets provide the join keys; sketches with one-bit buckets prefilter candidate pairs before exact verification.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from areascope.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    run_start_mask,
    sizes_to_parent_indices,
    concat_ranges,
    to_struct_array,
)
from areascope.llm.words import LOWER_CASE_TABLE, Words, dense_ids

SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, keys array<bigint>"
# The low bits of a join key encode its size band.
BANDS = 32
_BITS_PER_SHINGLE = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Similarity criterion: two texts' `width`-word shingle sets have a Jaccard index of at least `threshold`.

    A pair belongs to size band b if its smaller set has between 2**b and 2**(b + 1) - 1 shingles.
    """

    width: int
    threshold: Fraction

    def max_difference(
        self, first_size: np.ndarray | int, second_size: np.ndarray | int
    ) -> np.ndarray | int:
        """Return the largest symmetric difference at which sets of these sizes still meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (first_size + second_size)
            * (denominator - numerator)
            // (denominator + numerator)
        )

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowest and highest band in which each set can have a match, or -1 for an empty set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            np.frexp(-(-sizes * numerator // denominator))[1] - 1,
            np.frexp(sizes)[1] - 1,
        )

    def spare_keys(self, band: int) -> int:
        """Return how many keys a join can safely skip. Similar sets in this band share more keys than this."""
        return int(self._max_difference_in(band, 2 ** (band + 1) - 1)) // 4

    def key_count(self, band: int, sizes: np.ndarray | int) -> np.ndarray | int:
        """Return the number of join keys per set: more than can differ or be skipped (pigeonhole principle)."""
        return self._max_difference_in(band, sizes) + self.spare_keys(band) + 1

    def cell_count(self, band: int) -> int:
        """Return the number of buckets in a sketch for this band.

        It exceeds the key count by 25% so that the sparsest buckets, where unrelated sets collide, are not keys.
        """
        return int(self.key_count(band, 2 ** (band + 1) - 1)) * 5 // 4

    def _max_difference_in(self, band: int, sizes: np.ndarray | int) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        band_max = 2 ** (band + 1) - 1
        return self.max_difference(
            sizes,
            np.where(sizes > band_max, band_max, sizes * denominator // numerator),
        )


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the size of each set."""
    words = _tokenize_for_shingling(texts, width)
    starts, counts = words.windows(width)
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    hashes = np.zeros(len(word_hashes), np.uint64)
    for offset in range(width):
        hashes = _mix64(hashes[: len(word_hashes) - offset] + word_hashes[offset:])
    return _sort_and_deduplicate_runs(hashes[starts], counts)


def sketch_texts(texts: pa.Array, similarity: JaccardSimilarity) -> pa.StructArray:
    """Compute each text's shingle set size, 128-bit set fingerprint, and join keys for all of its bands."""
    shingles, sizes = hash_shingle_sets(texts, similarity.width)
    offsets = sizes_to_offsets(sizes)

    min_bands, max_bands = similarity.bands(sizes)
    text_indices = [np.empty(0, np.int64)]
    keys = [np.empty(0, np.int64)]
    for band in range(max_bands.max() + 1):
        members = np.flatnonzero((min_bands <= band) & (band <= max_bands))
        if len(members):
            text_indices.append(
                np.repeat(members, similarity.key_count(band, sizes[members]))
            )
            keys.append(
                _band_keys(
                    shingles[concat_ranges(offsets[members], sizes[members])],
                    sizes[members],
                    band,
                    similarity,
                )
            )
    text_indices = np.concatenate(text_indices)
    keys = np.concatenate(keys)
    fingerprints = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    return to_struct_array(
        {
            "n_shingles": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "keys": to_list_array(
                text_indices, len(texts), keys[np.argsort(text_indices, kind="stable")]
            ),
        }
    )


def bit_sketches(texts: pa.Array, width: int) -> pa.ListArray:
    """Build a sketch with one-bit buckets for each text, packed into a power-of-two number of 64-bit words."""
    shingles, sizes = hash_shingle_sets(texts, width)
    lengths = 2 ** np.frexp(_BITS_PER_SHINGLE * sizes // 64)[1].astype(np.int64)
    offsets = sizes_to_offsets(lengths)
    buckets = (_mix64(shingles) >> 1).view(np.int64) % np.repeat(64 * lengths, sizes)
    sketches = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(
        sketches, np.repeat(offsets[:-1], sizes) + buckets // 64, 1 << buckets % 64
    )
    return pa.ListArray.from_arrays(offsets, sketches)


def fold_to_common_width(sketches: pa.ListArray) -> np.ndarray:
    """XOR-fold the output of `bit_sketches` to the smallest width, returning one matrix row per sketch.

    A folded sketch is identical to one built directly at the smaller width.
    """
    lengths = np.diff(sketches.offsets.to_numpy())
    chunks = sketches.flatten().to_numpy().view(np.uint64).reshape(-1, lengths.min())
    return np.bitwise_xor.reduceat(
        chunks, sizes_to_offsets(lengths // lengths.min())[:-1]
    )


def find_spanning_edges(
    texts: pa.Array, groups: np.ndarray, similarity: JaccardSimilarity
) -> Iterator[tuple[int, int]]:
    """Yield verified edges of a spanning forest of the similarity graph, treating each group as already connected.

    Visited texts are no longer candidates, so k near duplicates take about k comparisons and yield k - 1 edges.
    """
    shingle_sets = _ShingleSets(texts, similarity)
    unvisited = np.ones(len(texts), bool)

    def visit_group(node: int) -> list[int]:
        members = np.flatnonzero(unvisited & (groups == groups[node]))
        unvisited[members] = False
        return members.tolist()

    while unvisited.any():
        frontier = visit_group(unvisited.argmax())
        while frontier and unvisited.any():
            node = frontier.pop()
            for neighbor in shingle_sets.similar_to(
                node, np.flatnonzero(unvisited)
            ).tolist():
                if unvisited[neighbor]:
                    yield node, neighbor
                    frontier += visit_group(neighbor)


class _ShingleSets:
    """Exact shingle sets and their one-bit parity sketches. Every text must contain at least one word."""

    def __init__(self, texts: pa.Array, similarity: JaccardSimilarity):
        self._similarity = similarity
        words = _tokenize_for_shingling(texts, similarity.width)
        starts, counts = words.windows(similarity.width)
        self._shingles, self._sizes = _sort_and_deduplicate_runs(
            dense_ids(words.window_keys(starts, similarity.width)), counts
        )
        self._bounds = sizes_to_offsets(self._sizes)
        self._held = np.zeros(self._shingles.max() + 1, bool)
        n_bits = 64 * (_BITS_PER_SHINGLE * len(self._shingles) // len(texts) // 64 + 1)
        buckets = (_mix64(self._shingles.view(np.uint64)) % np.uint64(n_bits)).view(
            np.int64
        )
        parities = np.zeros(len(texts) * n_bits, np.uint8)
        np.add.at(
            parities,
            sizes_to_parent_indices(self._sizes) * n_bits + buckets,
            np.uint8(1),
        )
        self._sketches = (
            np.packbits(parities & 1).view(np.uint64).reshape(len(texts), -1)
        )

    def similar_to(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        query_size = self._sizes[query_index]
        sizes = self._sizes[candidates]
        max_diff = self._similarity.max_difference(query_size, sizes)
        hamming = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[query_index]
        ).sum(axis=1, dtype=np.int64)
        passes_filter = np.maximum(hamming, abs(sizes - query_size)) <= max_diff
        candidates = candidates[passes_filter]
        sizes = sizes[passes_filter]
        max_diff = max_diff[passes_filter]
        if not len(candidates):
            return candidates
        query_shingles = self._shingles[
            self._bounds[query_index] : self._bounds[query_index + 1]
        ]
        self._held[query_shingles] = True
        is_shared = self._held[
            self._shingles[concat_ranges(self._bounds[candidates], sizes)]
        ]
        self._held[query_shingles] = False
        intersection_sizes = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[query_size + sizes - 2 * intersection_sizes <= max_diff]


def _tokenize_for_shingling(texts: pa.Array, width: int) -> Words:
    """Tokenize into lowercase words. Texts of 1 to `width` - 1 words are padded with empty words to one shingle."""
    words = Words.of(texts, LOWER_CASE_TABLE)
    pad_counts = np.maximum(width - words.counts, 0) * (words.counts > 0)
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([""], words.vocabulary.type)]
    )
    codes = np.insert(
        words.codes, np.repeat(words.bounds[1:], pad_counts), len(words.vocabulary)
    )
    return Words(vocabulary, codes, sizes_to_offsets(words.counts + pad_counts))


def _sort_and_deduplicate_runs(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each run of `values` in place, then return the deduplicated runs, concatenated, and their lengths."""
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[:-1][counts > 0]] = True
    return values[is_first], np.diff(sizes_to_offsets(is_first)[offsets])


def _band_keys(
    shingles: np.ndarray, sizes: np.ndarray, band: int, similarity: JaccardSimilarity
) -> np.ndarray:
    """Return one band's join keys as a flat array, using the most populated buckets of each set's sketch.

    Hashes must be sorted within each set. Identical buckets have the same shingle count, so two sets rank their
    shared buckets in the same order.
    """
    n_buckets = similarity.cell_count(band)
    buckets = sizes_to_parent_indices(sizes) * n_buckets + (
        (shingles >> 32) * np.uint64(n_buckets) >> 32
    ).view(np.int64)
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    sketches = np.zeros(len(sizes) * n_buckets, np.uint64)
    loads = np.zeros(len(sizes) * n_buckets, np.uint8)
    sketches[buckets[bucket_starts]] = np.bitwise_xor.reduceat(shingles, bucket_starts)
    loads[buckets[bucket_starts]] = np.minimum(
        np.diff(bucket_starts, append=len(buckets)), 255
    )
    ranked_buckets = np.argsort(~loads.reshape(-1, n_buckets), axis=1, kind="stable")
    rows, ranks = np.nonzero(
        np.arange(n_buckets) < similarity.key_count(band, sizes)[:, None]
    )
    key_buckets = ranked_buckets[rows, ranks]
    keys = _mix64(
        _mix64(sketches[rows * n_buckets + key_buckets]) + key_buckets.view(np.uint64)
    )
    return (keys * np.uint64(BANDS) + np.uint64(band)).view(np.int64)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> 29)
