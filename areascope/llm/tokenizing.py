"""Encode texts as token ids using the `tokenizers` library."""

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from areascope.llm.arrays import sizes_to_offsets
from areascope.llm.words import Words

# A worker evicts half of its word cache when the cache exceeds this size.
CACHE_BYTES = 48 << 20
# Mixes every ASCII whitespace character with inputs that tokenizers handle specially.
_PROBE_TEXT = " It's 12  o'clock,\tÉmile\n\n \u0301said .\r\n( ok\v)\f'll New York. McCOY's, A.B. "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Give the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


class TextEncoder:
    """Encode texts without truncating or adding special tokens, then append `end_id` to each.

    Some tokenizers ignore case, drop whitespace and split off punctuation. If a probe detects this behavior,
    texts are pre-tokenized the same way so that each distinct word is encoded only once.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        self._tokenizer, self._end_id = tokenizer, end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words, self._word_ids = pa.array([], pa.large_string()), self._encode([])
        probes = [
            _PROBE_TEXT,
            *(
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
        ]
        self.by_word = self._encode(probes) == _encode_by_parts(
            pa.array(probes), self._encode_punctuated
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        ids = (
            _encode_by_parts(texts, self._encode_punctuated)
            if self.by_word
            else self._encode(texts.to_pylist())
        )
        offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], self._end_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets), dtype=np.int32), terminated_ids
        )

    def _encode_punctuated(self, words: pa.Array) -> pa.ListArray:
        stripped = pc.ascii_rtrim(words, ".,")
        last_chars = pc.utf8_slice_codeunits(words, -1)
        is_alpha = pc.utf8_is_alpha(stripped)
        has_single_punct = pc.equal(
            pc.binary_length(words), pc.add(pc.binary_length(stripped), 1)
        )
        can_split = pc.and_(
            has_single_punct, pc.ascii_is_alpha(pc.utf8_slice_codeunits(stripped, -1))
        )
        split_words = pc.if_else(
            can_split,
            pc.binary_join_element_wise(
                stripped, last_chars, pa.scalar(" ", words.type)
            ),
            words,
        )
        return _encode_by_parts(
            pc.if_else(is_alpha, pc.ascii_lower(split_words), split_words),
            self._encode_cached,
        )

    def _encode_cached(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > CACHE_BYTES:
            # Keep the older half, since words seen first tend to be the most frequent.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        # Keep the hash table small by building it from the input words and probing it with the larger cache.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode(uncached_words.to_pylist())]
        )
        return self._word_ids.take(cache_indices)

    def _encode(self, texts: list[str]) -> pa.ListArray:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        offsets = sizes_to_offsets(np.fromiter(map(len, encoded), np.int64)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(encoded), np.int32)
        )


def _encode_by_parts(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Split texts on whitespace, encode each distinct word once, and concatenate the token ids per text."""
    words = Words.of(texts)
    encoded_words = encode(words.vocabulary).take(words.codes)
    return pa.ListArray.from_arrays(
        encoded_words.offsets.to_numpy()[words.bounds], encoded_words.values
    )
