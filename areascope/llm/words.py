"""Split texts into dictionary-encoded word arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from areascope.llm.arrays import sizes_to_offsets, concat_ranges
from areascope.llm.texts import to_bytes_and_offsets

# Byte translation tables. Texts are split on ASCII whitespace after translation.
IDENTITY_TABLE = bytes(range(256))
LOWER_CASE_TABLE = IDENTITY_TABLE.lower()
LOWER_CASE_NO_PUNCTUATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in LOWER_CASE_TABLE
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Text `i` is `codes[bounds[i]:bounds[i + 1]]`, where each code is an index into `vocabulary`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes = IDENTITY_TABLE) -> "Words":
        data, text_offsets = to_bytes_and_offsets(texts)
        buffers = pa.py_buffer(text_offsets), pa.py_buffer(
            data.tobytes().translate(translation)
        )
        tokens = pc.ascii_split_whitespace(
            pa.LargeStringArray.from_buffers(len(texts), *buffers)
        )
        encoded = tokens.values.dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(
            encoded.dictionary,
            codes[is_word],
            sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word `values` within each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset in `codes` of each `width`-word sliding window, and the window count per text.

        Windows never cross text boundaries.
        """
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def window_keys(
        self, starts: np.ndarray, width: int, scope: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return an integer key per window. Keys are equal if and only if the words and `scope` both match."""
        keys = np.zeros(len(starts), np.int64) + scope
        radix = len(self.vocabulary)
        for position in range(width):
            if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
                keys = dense_ids(keys)
            keys = keys * radix + self.codes[starts + position]
        return keys


def dense_ids(keys: np.ndarray) -> np.ndarray:
    """Map keys to consecutive zero-based ids in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
