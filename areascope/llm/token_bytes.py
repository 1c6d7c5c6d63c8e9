"""Load tokenizers whose tokens map back to the input bytes, and encode texts with a pair of them."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from areascope.llm.arrays import sizes_to_offsets
from areascope.llm.galloping import Tokens
from areascope.llm.texts import to_bytes_and_offsets

# Eviction threshold for each Python worker's cache of encoded words.
CACHE_BYTES = 48 << 20

_SPACE_AFTER_TEXT = re.compile(rb"[!-~] |[\xC3-\xDF]. ", re.DOTALL)
_PROBE_TEXT = "  It's 12,345 New York  é  à\u00a0 b\u3000 c \n d\r\n\r\n e. (f) 's 中文 😀 <|endoftext|> <s>\t g "


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token id (`spellings`) and an `encode` function for texts with a leading space."""

    spellings: pa.Array
    encode: Callable[[list[str]], list[list[int]]]


@dataclass(frozen=True)
class TokenizerFile:
    """A serializable tokenizer file: a byte-level `tokenizers` model if `.json`, otherwise a SentencePiece model."""

    is_json: bool
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        return cls(Path(path).suffix == ".json", Path(path).read_bytes())

    def load(self) -> Vocabulary:
        return (
            _load_byte_level_vocabulary(self.content)
            if self.is_json
            else _load_sentencepiece_vocabulary(self.content)
        )


class PairEncoder:
    """Encodes each text, prefixed with a space, with both tokenizers. Texts that fail either round trip get no tokens.

    If no token spans a word and the space after it, and a probe text encodes identically when split at those
    boundaries, texts are split into words and each distinct word is encoded only once.
    """

    def __init__(self, files: Sequence[TokenizerFile]):
        self.vocabularies = [file.load() for file in files]
        self._words = pa.array([], pa.large_string())
        self._uses = np.zeros(0, np.int32)
        self._encoded = self._encode(self._words)
        token_bytes = chain.from_iterable(
            vocabulary.spellings.to_pylist() for vocabulary in self.vocabularies
        )
        probe = pa.array([_PROBE_TEXT], pa.large_string())
        encoded_text = self._encode(probe)
        encoded_words = self._encode(_split_before_spaces(probe)[0])
        encodings_match = all(
            encoded_text[side].values == encoded_words[side].values for side in "ab"
        )
        self.by_word = encodings_match and not any(
            map(_SPACE_AFTER_TEXT.search, token_bytes)
        )

    def __call__(self, texts: pa.Array) -> list[Tokens]:
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        pieces, offsets = (
            _split_before_spaces(prefixed_texts)
            if self.by_word
            else (prefixed_texts, np.arange(len(texts) + 1))
        )
        dict_array = pieces.cast(pa.large_string()).dictionary_encode()
        encoded = (
            self._encode_cached(dict_array.dictionary)
            if self.by_word
            else self._encode(dict_array.dictionary)
        )
        codes, counts = dict_array.indices.to_numpy(), np.diff(offsets)
        is_lossless = (
            np.diff(
                sizes_to_offsets(
                    encoded["exact"].to_numpy(zero_copy_only=False)[codes]
                )[offsets]
            )
            == counts
        )
        codes, offsets = codes[np.repeat(is_lossless, counts)], sizes_to_offsets(
            counts * is_lossless
        )

        def build_tokens(side: str, vocabulary: Vocabulary) -> Tokens:
            ids_by_piece = encoded[side].take(codes)
            ids = ids_by_piece.values.to_numpy()
            token_lengths = pc.binary_length(vocabulary.spellings).to_numpy()
            return Tokens(
                ids,
                np.cumsum(token_lengths[ids], dtype=np.int32),
                ids_by_piece.offsets.to_numpy()[offsets],
            )

        return [build_tokens(*pair) for pair in zip("ab", self.vocabularies)]

    def _encode_cached(self, words: pa.Array) -> pa.RecordBatch:
        if self._words.nbytes + self._encoded.nbytes > CACHE_BYTES:
            most_used = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._words, self._encoded, self._uses = (
                self._words.take(most_used),
                self._encoded.take(most_used),
                self._uses[most_used],
            )
        # Keep the hash table small by building it from the input words and probing it with the larger cache.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._encoded = pa.concat_batches([self._encoded, self._encode(cache_misses)])
        self._uses = np.concatenate(
            [self._uses + (input_indices >= 0), np.zeros(len(cache_misses), np.int32)]
        )
        return self._encoded.take(cache_indices)

    def _encode(self, pieces: pa.Array) -> pa.RecordBatch:
        """Return each piece's token ids (`a`, `b`) and whether both encodings are lossless (`exact`)."""
        texts = pieces.to_pylist()
        columns = {}
        is_lossless = pa.scalar(True)
        for side, vocabulary in zip("ab", self.vocabularies):
            encoded = vocabulary.encode(texts)
            offsets = sizes_to_offsets(np.fromiter(map(len, encoded), np.int64))
            ids = np.fromiter(chain.from_iterable(encoded), np.int32)
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(offsets, vocabulary.spellings.take(ids)), b""
            )
            is_lossless = pc.and_(
                is_lossless, pc.equal(decoded, pieces.cast(pa.binary()))
            )
            columns[side] = pa.ListArray.from_arrays(offsets, ids)
        return pa.record_batch(columns | {"exact": is_lossless})


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each interior space that follows a known non-whitespace character.

    Only visible ASCII characters and U+00C0 to U+07FF count as known non-whitespace. Returns the pieces and the
    offsets that delimit each text's pieces.
    """
    data, text_offsets = to_bytes_and_offsets(texts)
    is_split_point = np.append(data == ord(" "), True)
    can_end_word = (data > 0x20) & (data < 0x7F)
    can_end_word[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_split_point[1:] &= can_end_word
    is_split_point[text_offsets - 1] = False
    is_split_point[text_offsets] = True
    split_offsets = np.flatnonzero(is_split_point)
    pieces = pa.LargeStringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(split_offsets, text_offsets)


def _load_byte_level_vocabulary(content: bytes) -> Vocabulary:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # The byte-level alphabet maps printable bytes to themselves and the rest to consecutive code points from U+0100.
    code_points = sorted(map(ord, ByteLevel.alphabet()))
    byte_decoder = dict(
        zip(
            (code_point for code_point in code_points if code_point > 0xFF),
            sorted(set(range(256)) - set(code_points)),
        )
    )
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    token_bytes = [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]

    def encode(texts: list[str]) -> list[list[int]]:
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    return Vocabulary(pa.array(token_bytes, pa.binary()), encode)


def _load_sentencepiece_vocabulary(content: bytes) -> Vocabulary:
    model = SentencePieceProcessor(model_proto=content)

    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    # Most models add the leading space themselves.
    prefix_length = int(decode_token(model.encode("x")[0]).startswith(b" "))

    def encode(texts: list[str]) -> list[list[int]]:
        return model.encode([text[prefix_length:] for text in texts], num_threads=1)

    return Vocabulary(
        pa.array(map(decode_token, range(len(model))), pa.binary()), encode
    )
