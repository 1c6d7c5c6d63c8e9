"""Serialize and parse WARC 1.1 records and files in the IIPC Zstandard format (`.warc.zst`).

A file starts with a skippable frame containing a compression dictionary. Each record follows in its own frame,
allowing random access by offset, while the dictionary avoids repeating content that small records have in common.
"""

import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence

import zstandard

DICTIONARY_BYTES = 110 << 10
# Maximum number of bytes per record used for dictionary training.
EXCERPT_BYTES = 64 << 10

# Magic numbers for skippable frames, including the one that marks a dictionary.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
# An empty skippable frame, which all readers ignore.
PADDING_FRAME = struct.pack(_FRAME_HEADER_FORMAT, _SKIPPABLE_MAGIC_RANGE[0], 0)

_BLANK_LINE = b"\r\n\r\n"
_MIN_SAMPLES = 16
_RUN_LENGTH_BLOCK = 1


class ArchiveError(ValueError):
    """Raised when a file is truncated, corrupt or not in WARC format."""


def format_message(
    start_line: str, headers: Mapping[str, object], body: bytes = b""
) -> bytes:
    """Serialize a WARC or HTTP message, omitting headers whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, body])


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a message into its headers (keyed by lowercase name) and body."""
    raw_headers, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a single WARC record."""
    return format_message(
        "WARC/1.1", {**headers, "Content-Length": len(block)}, block + _BLANK_LINE
    )


def build_header_and_compressor(
    sample: Sequence[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on sample records and return the file's leading dictionary frame and a matching compressor."""
    # Repeat the excerpts if needed, because the trainer rejects too few samples.
    excerpts = [record[:EXCERPT_BYTES] for record in sample] * -(
        -_MIN_SAMPLES // len(sample)
    )
    dict_size = min(DICTIONARY_BYTES, max(sum(map(len, sample)) // 16, 1024))
    dictionary = zstandard.train_dictionary(
        dict_size, excerpts, k=512, d=8, split_point=1.0, level=level
    )
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    dictionary.precompute_compress(level=level)
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    return (
        struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_MAGIC, len(compressed_dict))
        + compressed_dict,
        compressor,
    )


def read_records(
    pieces: Iterable[bytes],
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield each record's file offset, compressed length, headers and content block.

    A record may span multiple frames, and `pieces` may be split at any byte. At most one record is buffered.
    """
    record, start, headers = bytearray(), None, None
    for offset, end, data in _iter_frames(_ByteCursor(pieces)):
        record += data
        start = offset if start is None else start
        if headers is None and (header_end := record.find(_BLANK_LINE)) >= 0:
            headers, _ = parse_message(bytes(record[:header_end]))
            if (
                not record.startswith(b"WARC/")
                or not headers.get("content-length", "").isdecimal()
            ):
                raise ArchiveError(f"No record starts at byte {start}.")
            block_start = header_end + len(_BLANK_LINE)
            block_end = block_start + int(headers["content-length"])
        if headers and len(record) >= block_end + len(_BLANK_LINE):
            if record[block_end:] != _BLANK_LINE:
                raise ArchiveError(
                    f"The record at byte {start} does not end with its frame."
                )
            yield start, end - start, headers, bytes(record[block_start:block_end])
            record, start, headers = bytearray(), None, None
    if record:
        raise ArchiveError(f"The record at byte {start} is cut off.")


class _ByteCursor:
    """Buffered reader over a stream of byte chunks. `offset` is the position of the next unread byte."""

    def __init__(self, pieces: Iterable[bytes]):
        self._pieces = iter(pieces)
        self._held = bytearray()
        self.offset = 0

    def has(self, size: int) -> bool:
        while (
            len(self._held) < size and (chunk := next(self._pieces, None)) is not None
        ):
            self._held += chunk
        return len(self._held) >= size

    def take(self, size: int) -> bytearray:
        if not self.has(size):
            raise ArchiveError(
                f"The file is cut off after {self.offset + len(self._held)} bytes."
            )
        data = self._held[:size]
        del self._held[:size]
        self.offset += size
        return data


def _iter_frames(cursor: _ByteCursor) -> Iterator[tuple[int, int, bytes]]:
    """Yield the start offset, end offset and decompressed data of each non-skippable frame."""
    decompressor = zstandard.ZstdDecompressor()
    while cursor.has(1):
        offset = cursor.offset
        magic = int.from_bytes(cursor.take(4), "little")
        try:
            if magic == zstandard.MAGIC_NUMBER:
                data = decompressor.decompressobj().decompress(_read_frame(cursor))
                yield offset, cursor.offset, data
            elif magic in _SKIPPABLE_MAGIC_RANGE:
                content = cursor.take(int.from_bytes(cursor.take(4), "little"))
                decompressor = (
                    _create_decompressor(bytes(content))
                    if magic == _DICTIONARY_MAGIC
                    else decompressor
                )
            else:
                raise ArchiveError(f"No frame starts at byte {offset}.")
        except zstandard.ZstdError as error:
            raise ArchiveError(
                f"The frame at byte {offset} is damaged: {error}"
            ) from error


def _read_frame(cursor: _ByteCursor) -> bytearray:
    """Return the complete frame whose magic number was just consumed.

    Each block has a 3-byte header containing a last-block flag, the block type and the block size.
    """
    frame = bytearray(zstandard.FRAME_HEADER) + cursor.take(1)
    frame += cursor.take(zstandard.frame_header_size(frame) - len(frame))
    has_checksum = zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        frame += cursor.take(3)
        block_header = int.from_bytes(frame[-3:], "little")
        frame += cursor.take(
            1 if block_header >> 1 & 3 == _RUN_LENGTH_BLOCK else block_header >> 3
        )
        is_last = block_header & 1
    return frame + cursor.take(4 * has_checksum)


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
