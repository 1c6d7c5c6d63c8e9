"""Word-level suffix array for matching test-set suffixes against one corpus shard."""

import numpy as np

from areascope.llm.arrays import run_start_mask, concat_ranges


class SuffixArray:
    """Suffix array over word codes. Code 0 is a sentinel that terminates a suffix; the sequence must end with it.

    Suffixes are sorted on at least their first `depth` words, using prefix doubling on the remaining ties.
    """

    def __init__(self, codes: np.ndarray, depth: int):
        self._codes = codes
        self.order = np.flatnonzero(codes)
        size = len(codes)
        # Each sentinel has a unique rank below all word ranks, so ties never extend past the end of a suffix.
        ranks = np.arange(size)
        indices = np.arange(len(self.order))
        keys = codes[self.order]
        prefix_length = 1
        while len(indices):
            sort_order = np.argsort(keys)
            suffixes = self.order[indices][sort_order]
            is_group_start = run_start_mask(keys[sort_order])
            self.order[indices] = suffixes
            if prefix_length >= depth:
                break
            ranks[suffixes] = size + np.maximum.accumulate(indices * is_group_start)
            is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
            indices = indices[is_tied]
            suffixes = suffixes[is_tied]
            keys = ranks[suffixes] * (2 * size) + ranks[suffixes + prefix_length]
            prefix_length *= 2

    def search(
        self, test_codes: np.ndarray, suffixes: np.ndarray, min_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search for the given `suffixes` of `test_codes`, narrowing each suffix array range one word at a time.

        Each item in `test_codes` must end with a 0. Suffixes with a common prefix should be adjacent so that they
        share binary searches.

        Returns two arrays. The first holds the non-nested matches that reach their suffix's `min_words`, as sorted
        rows of (start in the shard, length, earliest matching start in `test_codes`). The second holds, for each
        suffix, the suffix array range that matches its first `min_words` words.
        """
        matches = [np.empty((0, 3), np.int64)]
        seed_ranges = np.zeros((2, len(suffixes)), np.int64)
        active, length = np.arange(len(suffixes)), 0
        low = np.zeros_like(active)
        high = np.full_like(active, len(self.order))
        while len(active):
            next_low, next_high = self._narrowed(
                test_codes[suffixes[active] + length], length, low, high
            )
            is_seed = length == min_words[active]
            seed_ranges[:, active[is_seed]] = low[is_seed], high[is_seed]
            # Among suffixes that share a range, the one with the widest next range determines which matches to emit.
            eligible = np.flatnonzero(length >= min_words[active])
            eligible = eligible[
                np.lexsort(((next_low - next_high)[eligible], low[eligible]))
            ]
            group_starts = np.flatnonzero(run_start_mask(low[eligible]))
            eligible, test_starts = eligible[group_starts], np.minimum.reduceat(
                suffixes[active[eligible]], group_starts
            )
            for start, stop in (
                (low[eligible], next_low[eligible]),
                (next_high[eligible], high[eligible]),
            ):
                shard_starts = self.order[concat_ranges(start, stop - start)]
                matches.append(
                    np.column_stack(
                        [
                            shard_starts,
                            np.full_like(shard_starts, length),
                            test_starts.repeat(stop - start),
                        ]
                    )
                )
            can_extend = next_low < next_high
            active = active[can_extend]
            low = next_low[can_extend]
            high = next_high[can_extend]
            length = length + 1
        return _drop_nested_matches(np.concatenate(matches)), seed_ranges

    def _narrowed(
        self, words: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Narrow each range to the suffixes with the given word at `offset`. The sentinel 0 never matches."""
        is_new_query = run_start_mask(words, low)
        words = words[is_new_query]
        high = high[is_new_query]
        low = self._first_at_least(words, offset, low[is_new_query], high)
        high = np.where(
            words > 0, self._first_at_least(words + 1, offset, low, high), low
        )
        return np.stack([low, high])[:, np.cumsum(is_new_query) - 1]

    def _first_at_least(
        self, words: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the lower bound: the first index whose word at `offset` is >= the given word."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_less = self._codes[self.order[middle] + offset] < words[active]
            low[active[is_less]], high[active[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
            active = active[low[active] < high[active]]
        return low


def _drop_nested_matches(matches: np.ndarray) -> np.ndarray:
    starts, lengths, test_starts = matches.T
    sort_order = np.lexsort((test_starts, -lengths, starts))
    return matches[
        sort_order[
            run_start_mask(np.maximum.accumulate((starts + lengths)[sort_order]))
        ]
    ]
