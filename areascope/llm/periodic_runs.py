"""Detect and collapse periodic repetition in text, such as crawled boilerplate and degenerate model output.

No shuffle is required. Each task first uses vectorized operations to narrow its texts down to candidate segments,
then finds the runs in those segments with a suffix automaton (`suffix_automaton`).
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascope.llm.arrays import (
    sizes_to_offsets,
    range_coverage_mask,
    to_list_array,
    sizes_to_parent_indices,
    concat_ranges,
    to_struct_array,
)
from areascope.llm.columns import pack_row, unpack_row
from areascope.llm.suffix_automaton import find_maximal_runs
from areascope.llm.texts import map_texts
from areascope.llm.words import Words, dense_ids

_RESULT_TYPES = {
    "n_words": "bigint",
    "runs": "array<struct<start: bigint, length: bigint, period: bigint>>",
    "n_dropped": "bigint",
    "collapsed_text": "string",
}
_NARROWINGS = 3


def find_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Add each text's periodic `runs` and a `collapsed_text` that keeps only the first period of each run.

    Words are split on ASCII whitespace and indexed from 0. A run is a segment of at least `min_words` words that
    contains its smallest period at least twice and cannot be extended in either direction. `runs` lists
    (`start`, `length`, `period`) ordered by start, then period; runs may overlap or nest. `n_dropped` counts how many
    of the text's `n_words` fall within a run after its first period. The rest are joined with single spaces.

    Null or empty texts have no words and collapse to an empty string. Each text is processed in full, in
    O(n log n) time, and must fit in a task's memory. Rows are processed independently, so ids may be null or
    duplicated. Other columns pass through unless they share a result column's name. Empty input returns an empty
    result.
    """
    if min_words < 2:
        raise ValueError("A run holds at least two words.")
    result_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items()
    )
    result = map_texts(lambda: partial(_search, min_words=min_words), result_schema)
    return unpack_row(
        docs.select(pack_row(), result.alias("found")),
        {name: F.col("found")[name] for name in _RESULT_TYPES},
    )


def _search(texts: pa.Array, min_words: int) -> pa.StructArray:
    words = Words.of(texts)
    segments, offsets = words, words.bounds[:-1]
    for _ in range(_NARROWINGS):
        segments, offsets = _narrowed(segments, offsets, min_words)
    run_tuples = [
        (offset + start, period, length)
        for offset, (segment_start, segment_end) in zip(
            offsets.tolist(), pairwise(segments.bounds)
        )
        for start, length, period in find_maximal_runs(
            segments.codes[segment_start:segment_end].tolist()
        )
        if length >= min_words
    ]
    starts, periods, lengths = np.array(sorted(run_tuples), np.int64).reshape(-1, 3).T
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    runs = to_struct_array(
        {
            "start": starts - words.bounds[text_indices],
            "length": lengths,
            "period": periods,
        }
    )

    drop_mask = range_coverage_mask(
        starts + periods, starts + lengths, len(words.codes)
    )
    n_dropped = words.totals(drop_mask)
    retained_words = words.vocabulary.cast(pa.string()).take(words.codes[~drop_mask])
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(
            sizes_to_offsets(words.counts - n_dropped), retained_words
        ),
        " ",
    )
    return to_struct_array(
        dict(
            zip(
                _RESULT_TYPES,
                (
                    words.counts,
                    to_list_array(text_indices, len(texts), runs),
                    n_dropped,
                    collapsed,
                ),
            )
        )
    )


def _narrowed(
    segments: Words, offsets: np.ndarray, min_words: int
) -> tuple[Words, np.ndarray]:
    """Return the subsegments that could contain a run, and their offsets. No run is dropped or truncated.

    A run has a matching prefix and suffix of at least half its length. Each of its words is therefore covered by
    a window of ceil(`min_words` / 2) words that occurs at least twice in the segment.
    """
    width = (min_words + 1) // 2
    starts, counts = segments.windows(width)
    segment_ids = sizes_to_parent_indices(counts)
    keys = dense_ids(segments.window_keys(starts, width, segment_ids))
    is_repeated = np.bincount(keys)[keys] > 1
    starts, segment_ids = starts[is_repeated], segment_ids[is_repeated]

    is_start = (np.diff(starts, prepend=0) > width) | (
        np.diff(segment_ids, prepend=-1) > 0
    )
    sub_starts, segment_ids, sizes = (
        starts[is_start],
        segment_ids[is_start],
        starts[np.roll(is_start, -1)] + width - starts[is_start],
    )
    sub_starts, segment_ids, sizes = (
        values[sizes >= min_words] for values in (sub_starts, segment_ids, sizes)
    )
    subsegments = Words(
        segments.vocabulary,
        segments.codes[concat_ranges(sub_starts, sizes)],
        sizes_to_offsets(sizes),
    )
    return subsegments, offsets[segment_ids] + sub_starts - segments.bounds[segment_ids]
