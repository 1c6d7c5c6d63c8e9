"""Write and read web pages as deduplicated, dictionary-compressed WARC files.

Pages are grouped by payload hash to find the first occurrence of each payload. Each task then serializes its pages
into files (see `warc_format`). Using Spark's built-in writer supports any storage Spark can access and ensures that
output from failed or duplicate task attempts is never visible. Reads stream through Spark's built-in reader, so
files can be of any size.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from areascope.llm.arrays import chunk_by_size
from areascope.llm.warc_format import (
    PADDING_FRAME,
    ArchiveError,
    format_message,
    format_record,
    build_header_and_compressor,
    parse_message,
    read_records,
)
from areascope.operators.skew import lookup_join, skew_join
from areascope.runtime import materialize, materialize_as_parquet
from areascope.sinks.filesystem import FileSystem
from areascope.sources.tables import escape_glob

WARC_SUFFIX = ".warc.zst"

_CHUNK_BYTES = 4 << 20
_MAX_CONCURRENT_RENAMES = 16
# These options make the text reader skip decompression and split files at every possible frame start.
_RAW_READ_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": WARC_SUFFIX,
    # The same option under its name in the shaded Hadoop client that Spark ships with.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": WARC_SUFFIX,
    "encoding": "ISO-8859-1",
    "lineSep": zstandard.FRAME_HEADER.decode("latin-1"),
}
# Standard WARC profile for a revisit whose payload is identical to an earlier one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7F]")
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages_df: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 32 << 20,
    sample_bytes: int = 4 << 20,
    level: int = 6,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to `folder`, which must not already contain an archive.

    The payload is the UTF-8 encoded HTML. Payloads of at least `min_revisit_bytes` are deduplicated: the page with
    the lowest id becomes a response, and the rest become revisits that reference it. All records are dated
    `captured_at` (default: now). Files roll over at `file_bytes`, and each file's dictionary is trained on its
    first `sample_bytes` of records. The `_SUCCESS` marker is written last.

    Null HTML is treated as empty. Large pages are never truncated and must fit in task memory. Null ids rank last,
    ties are broken by URL, and duplicate rows produce identical records. Spaces and control characters in URLs are
    percent-encoded, and a null URL becomes `about:blank`. Other columns are ignored, and empty input produces no
    WARC files.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    serialize = partial(
        _serialize_files,
        date=date,
        file_bytes=file_bytes,
        sample_bytes=sample_bytes,
        level=level,
    )
    files_df = _with_revisit_targets(pages_df, min_revisit_bytes).mapInArrow(
        serialize, "content binary"
    )
    # The text writer copies bytes without validating them. The line separator is a skippable frame that readers ignore.
    writer = files_df.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(f"{folder}/_parts", compression="none", lineSep=PADDING_FRAME.decode())

    fs = FileSystem(pages_df.sparkSession, folder)
    part_files = sorted(
        name
        for name, size in fs.sizes_in(f"{folder}/_parts").items()
        if size and name[:5] == "part-"
    )
    target_paths = (
        f"{folder}/pages-{file_index:07d}{WARC_SUFFIX}" for file_index in count()
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                fs.rename,
                (f"{folder}/_parts/{name}" for name in part_files),
                target_paths,
            )
        )
    fs.create_empty(f"{folder}/_SUCCESS")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `.warc.zst` files in `folder`, returning one row per response or revisit record.

    The columns are the record's location (`file`, `offset`, `length`); `record_id`, `record_type`, `page_id` and
    `url`; the page and record a revisit references (`refers_to`, `refers_to_record`); `payload_bytes` and
    `payload_digest` (base32 SHA-1) of the full payload; and `payload`, for responses only.

    Each task buffers only a few records at a time. A corrupt file or digest mismatch raises an error.
    """
    raw_df = spark.read.options(
        pathGlobFilter=f"*{WARC_SUFFIX}", **_RAW_READ_OPTIONS
    ).text(escape_glob(folder))
    chunks_df = raw_df.select(
        "_metadata.file_path", "_metadata.file_size", F.col("value").cast("binary")
    )
    return chunks_df.mapInArrow(_parse_files, from_arrow_schema(_RECORDS_SCHEMA))


def restore_pages(records_df: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and `html` for each `read_warc` row, resolving revisits to their response's payload.

    The response can be in any file, and the join handles skew from responses with many revisits. If the response
    is missing from `records_df`, `html` is null. Invalid UTF-8 is replaced with U+FFFD. `records_df` is evaluated
    once and may be empty.
    """
    selected_df = records_df.select(
        "record_type", "record_id", "refers_to_record", "page_id", "url", "payload"
    )
    staged_df = materialize_as_parquet(
        selected_df.withColumn("row_id", F.monotonically_increasing_id())
    )
    responses_df, revisits_df = (
        staged_df.where(F.col("record_type") == kind)
        for kind in ("response", "revisit")
    )
    revisits_df = revisits_df.selectExpr(
        "row_id", "page_id", "url", "refers_to_record AS record_id"
    )

    revisit_counts_df = materialize(
        revisits_df.groupBy("record_id").agg(F.count("*").alias("revisits"))
    )
    matched_df = lookup_join(
        responses_df, revisit_counts_df, ["record_id"], "inner", spread_by="row_id"
    )
    payloads_df = materialize_as_parquet(
        matched_df.groupBy("record_id", "revisits").agg(
            F.min("payload").alias("payload")
        )
    )
    resolved_df = skew_join(
        revisits_df,
        payloads_df,
        ["record_id"],
        "left",
        spread_by="row_id",
        size="revisits",
    )
    page_cols = (
        "page_id",
        "url",
        F.make_valid_utf8(F.col("payload").cast("string")).alias("html"),
    )
    return responses_df.select(*page_cols).union(resolved_df.select(*page_cols))


def _with_revisit_targets(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return each `page` with its `payload` and, for revisits, the `original` page it duplicates."""
    page_id = F.col("page_id").cast("bigint")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.coalesce("url", F.lit("about:blank"))
    page = F.struct(
        page_id.isNull().alias("unnumbered"), page_id.alias("id"), url.alias("url")
    )
    # Deduplicate on SHA-256 because, unlike the archive's SHA-1, it has no known collisions.
    hashed_df = pages_df.select(
        page.alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("key"),
    )
    by_payload = hashed_df.where(F.octet_length("payload") >= min_bytes).groupBy("key")
    duplicates_df = materialize(
        by_payload.agg(
            F.min("page").alias("first"), F.count("*").alias("copies")
        ).where("copies > 1")
    )
    joined_df = lookup_join(
        hashed_df, duplicates_df, ["key"], "left", spread_by="page", size="copies"
    )
    return joined_df.select(
        "page",
        "payload",
        F.when(F.col("page") != F.col("first"), F.col("first")).alias("original"),
    )


def _serialize_files(
    batches: Iterator[pa.RecordBatch],
    date: str,
    file_bytes: int,
    sample_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    records = (
        _format_page_record(date=date, **row)
        for batch in batches
        for chunk in chunk_by_size(
            pc.binary_length(batch["payload"]).to_numpy(), _CHUNK_BYTES
        )
        for row in batch[chunk].to_pylist()
    )
    sample = []
    for file_index in count():
        # Sampled records that did not fit in the previous file carry over to the start of this one.
        sample += _take_until_bytes(records, sample_bytes - sum(map(len, sample)))
        if not sample:
            return
        header, compressor = build_header_and_compressor(sample, level)
        name = f"{TaskContext.get().partitionId()} {file_index} {_payload_digest(sample[0])}"
        warcinfo = compressor.compress(_format_warcinfo_record(name, date))
        pending = iter(sample)
        frames = _take_until_bytes(
            map(compressor.compress, chain(pending, records)),
            max(file_bytes - len(header), 1),
        )
        yield pa.record_batch(
            {"content": pa.array([b"".join([header, warcinfo, *frames])], pa.binary())}
        )
        sample = list(pending)


def _take_until_bytes(items: Iterator[bytes], byte_budget: int) -> list[bytes]:
    """Consume and return items until their total size reaches `byte_budget` or the iterator is exhausted."""
    consumed = []
    while byte_budget > 0 and (item := next(items, None)) is not None:
        consumed.append(item)
        byte_budget -= len(item)
    return consumed


def _format_warcinfo_record(name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": date,
    }
    block = b"software: areascope\r\nformat: WARC File Format 1.1\r\n"
    return format_record(headers | {"Content-Type": "application/warc-fields"}, block)


def _format_page_record(
    page: dict, payload: bytes, original: dict | None, date: str
) -> bytes:
    digest = _payload_digest(payload)

    def build_record_id(target_page: dict) -> str:
        return _record_id(f"{target_page['id']} {target_page['url']} {date} {digest}")

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return format_record(
        headers,
        format_message("HTTP/1.1 200 OK", http_headers, b"" if original else payload),
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy(False) for column in batch.columns))
    )
    files = groupby(rows, itemgetter(0, 1))
    return _to_record_batches(
        page
        for file, chunks in files
        for page in _parse_file_rows(*file, map(itemgetter(2), chunks))
    )


def _parse_file_rows(
    path: str, file_size: int, chunks: Iterable[bytes]
) -> Iterator[dict]:
    try:
        for offset, length, headers, block in read_records(
            _restore_separators(chunks, file_size)
        ):
            if headers.get("warc-type") in ("response", "revisit"):
                yield _parse_page_record(path, offset, length, headers, block)
    except ArchiveError as error:
        raise ArchiveError(f"{path}: {error}") from error


def _restore_separators(chunks: Iterable[bytes], size: int) -> Iterator[bytes]:
    """Yield all `size` bytes of a file, reinserting the separators that the text reader stripped between chunks."""
    for chunk in chunks:
        restored = chunk + zstandard.FRAME_HEADER if len(chunk) < size else chunk
        size -= len(restored)
        yield restored
    if size:
        raise ArchiveError("The file does not have the size that it was listed with.")


def _parse_page_record(
    path: str, offset: int, length: int, headers: dict[str, str], block: bytes
) -> dict:
    http_headers, payload = parse_message(block)
    algorithm, _, expected_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    expected_digest = expected_digest if algorithm == "sha1" else None
    if headers["warc-type"] == "revisit":
        size = _parse_optional_int(http_headers.get("content-length"))
        digest = expected_digest
        payload = None
    else:
        size = len(payload)
        digest = _payload_digest(payload)
        if expected_digest not in (None, digest):
            raise ArchiveError(
                f"The payload at byte {offset} does not have its digest."
            )
    record = headers.get("warc-record-id"), headers["warc-type"]
    page = _parse_optional_int(headers.get("page-id")), headers.get("warc-target-uri")
    original = _parse_optional_int(headers.get("refers-to-page-id")), headers.get(
        "warc-refers-to"
    )
    return dict(
        zip(
            _RECORDS_SCHEMA.names,
            (path, offset, length, *record, *page, *original, size, digest, payload),
        )
    )


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["payload"] or b"") + 1024
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(name: str) -> str:
    """Derive a deterministic record id from `name`, so that task retries and revisits compute the same id."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_uri(url: str) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
