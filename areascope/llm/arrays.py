"""Helpers for ragged NumPy arrays in Arrow list layout: a flat array with one contiguous segment per row."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each flattened value, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def range_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the indices covered by any [start, stop) range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most `max_size`. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """Build an Arrow struct array from a mapping of field names to columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    row_idx: np.ndarray, num_rows: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array with one list per row. `values` must be sorted by their parent index, `row_idx`."""
    return pa.ListArray.from_arrays(
        pa.array(
            sizes_to_offsets(np.bincount(row_idx, minlength=num_rows)), pa.int32()
        ),
        values,
    )
