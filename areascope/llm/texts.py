"""Apply vectorized functions to a text column in size-bounded chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from areascope.llm.arrays import chunk_by_size

CHUNK_BYTES = 1 << 20

TextFunction = Callable[[pa.Array], pa.Array]


def map_texts(
    make_transform: Callable[[], TextFunction],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Map the `text` column to values of `result_type` with an Arrow UDF, treating nulls as empty strings.

    Each task calls `make_transform` once. The returned function receives whole texts in chunks of about
    `chunk_bytes`, so working memory scales with the longest text rather than the partition size.
    """

    @F.arrow_udf(result_type)
    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            texts = batch.fill_null("")
            chunks = chunk_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)
            yield pa.concat_arrays([transform(texts[chunk]) for chunk in chunks])

    return transform_batches("text")


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
