"""Tests for reading and writing WARC files. All pages, malicious URLs and file corruption are synthetic."""

import base64
import hashlib
import io
import random
import re
import struct
from datetime import UTC, datetime
from itertools import islice, repeat
from pathlib import Path

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException

from areascope.llm import queries
from areascope.llm.warc import read_warc, restore_pages, write_warc
from areascope.llm.warc_format import (
    ArchiveError,
    format_message,
    format_record,
    build_header_and_compressor,
    read_records,
)
from areascope.operators import skew
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import rows, stored

PAGES_SCHEMA = "page_id bigint, url string, html string"
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
HTML_TEMPLATE = f"<html><head><title>{{}}</title></head><body><nav>{generate_text('menu', 300)}</nav><p>{{}}</p></body></html>"


def generate_pages(count: int) -> list[tuple]:
    return [
        (n, f"https://site.example/{n}", HTML_TEMPLATE.format(n, generate_text(n, 40)))
        for n in range(count)
    ]


def expected_report(pages: list[tuple], min_bytes: int = 0) -> list[tuple]:
    first_id_by_payload, report = {}, []
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        report.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return report


def make_reference_decompressor(content: bytes) -> zstandard.ZstdDecompressor:
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.decompress(content[8 : 8 + size])
    assert (magic, dictionary[:4]) == (0x184D2A5D, b"\x37\xa4\x30\xec")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("broadcast_bytes", "min_bytes"), [(10**8, 0), (0, 0), (10**8, 2)]
)
def test_pages_round_trip_across_multiple_files(
    spark, tmp_path, monkeypatch, broadcast_bytes, min_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 10)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["Not found"] * 100,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        generate_text(0, 400_000),
    ]
    pages = generate_pages(200) + [
        (-n, "https://odd.example/", text) for n, text in enumerate(texts, 1)
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA))
    write_warc(
        pages_df,
        str(tmp_path),
        min_revisit_bytes=min_bytes,
        file_bytes=6000,
        sample_bytes=80_000,
    )
    records = read_warc(spark, str(tmp_path)).toArrow()
    assert len(set(records["file"].to_pylist())) > 8
    assert rows(records, *REPORT_COLUMNS) == expected_report(pages, min_bytes)
    payloads = dict(rows(records, "record_id", "payload"))
    references = rows(records, "page_id", "url", "record_id", "refers_to_record")
    restored = [
        (page_id, url, payloads[original_id or record_id].decode())
        for page_id, url, record_id, original_id in references
    ]
    assert len(payloads) == len(pages) and restored == sorted(
        (*page[:2], page[2] or "") for page in pages
    )


def test_files_follow_standard_warc_zstd_layout(spark, tmp_path):
    pages = [
        *generate_pages(300),
        (300, "https://mirror.example/", generate_pages(1)[0][2]),
    ]
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    for name in ("first", "again"):
        write_warc(
            spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1),
            str(tmp_path / name),
            captured_at=captured_at,
        )
    content, rerun_content = (
        (tmp_path / name / "pages-0000000.warc.zst").read_bytes()
        for name in ("first", "again")
    )
    assert content == rerun_content and (tmp_path / "first" / "_SUCCESS").exists()

    decompressor = make_reference_decompressor(content)
    decompressed = decompressor.stream_reader(
        io.BytesIO(content), read_across_frames=True
    ).read()
    assert re.findall(rb"WARC-Type: (\w+)", decompressed) == [
        b"warcinfo",
        *[b"response"] * 300,
        b"revisit",
    ]
    assert decompressed.count(b"WARC-Date: 2024-05-06T07:08:09Z\r\n") == 302
    byte_ranges = rows(
        read_warc(spark, str(tmp_path / "first")), "page_id", "offset", "length"
    )
    records = [
        decompressor.decompress(content[offset : offset + length])
        for _, offset, length in byte_ranges
    ]
    assert decompressed.endswith(b"".join(records)) and records[7].endswith(
        f"\r\n\r\n{pages[7][2]}\r\n\r\n".encode()
    )
    assert len(content) < 0.4 * sum(
        len(zstandard.compress(record, 6)) for record in records
    )


def test_handles_nulls_ties_duplicate_rows_and_malicious_urls(spark, tmp_path):
    pages = [
        (None, "a", "x"),
        (5, "c", "x"),
        (5, "b", "x"),
        (5, "b", "x"),
        (None, None, None),
    ]
    pages.append((6, "é f\r\nPage-ID: 1", "y"))
    write_warc(spark.createDataFrame(pages, PAGES_SCHEMA), str(tmp_path))
    assert rows(
        read_warc(spark, str(tmp_path)), "page_id", "url", "record_type", "refers_to"
    ) == [
        *[(5, "b", "response", None)] * 2,
        (5, "c", "revisit", 5),
        (6, "é%20f%0D%0APage-ID:%201", "response", None),
        (None, "a", "revisit", 5),
        (None, "about:blank", "response", None),
    ]


def test_empty_input_writes_no_warc_files_and_overwrite_is_rejected(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert (
        not list(tmp_path.glob("*.zst")) and rows(read_warc(spark, str(tmp_path))) == []
    )
    with pytest.raises(AnalysisException):
        write_warc(
            spark.createDataFrame(generate_pages(1), PAGES_SCHEMA), str(tmp_path)
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.binary(max_size=20), st.sampled_from([1, 50, 200_000])),
        min_size=1,
        max_size=20,
    )
)
def test_arbitrary_records_round_trip_with_dictionary_compression(block_specs):
    blocks = [
        (pattern * repeat_count)[:300_000] for pattern, repeat_count in block_specs
    ]
    records = [format_record({"WARC-Type": "resource"}, block) for block in blocks]
    header, compressor = build_header_and_compressor(records, level=3)
    content = header + b"".join(map(compressor.compress, records))
    assert [block for *_, block in read_records([content])] == blocks


def test_reads_multi_frame_record_without_dictionary():
    record = format_record({"warc-type": "resource"}, b"abc\r\n\r\ndef")
    content = b"".join(
        zstandard.compress(record[start : start + 7])
        for start in range(0, len(record), 7)
    )
    ((offset, length, _, block),) = read_records([content])
    assert (offset, length, block) == (0, len(content), b"abc\r\n\r\ndef")


def test_reads_lazily_across_arbitrary_chunk_boundaries():
    frame = zstandard.compress(format_record({"WARC-Type": "resource"}, b"block"))
    infinite_stream = (bytes([byte]) for content in repeat(frame) for byte in content)
    assert [record[0] for record in islice(read_records(infinite_stream), 3)] == [
        0,
        len(frame),
        2 * len(frame),
    ]


def test_reads_multi_batch_file_with_frame_magic_in_payloads(spark, tmp_path):
    rng = random.Random(0)
    archive_dir = tmp_path / "crawl [1]"
    payloads = [
        rng.randbytes(900) + zstandard.FRAME_HEADER * (n % 3) for n in range(12_000)
    ]
    blocks = (format_message("HTTP/1.1 200 OK", {}, payload) for payload in payloads)
    frames = [
        zstandard.compress(format_record({"WARC-Type": "response"}, block))
        for block in blocks
    ]
    assert zstandard.FRAME_HEADER * 2 in frames[-1]
    skippable_frame = struct.pack("<II", 0x184D2A50, 4) + zstandard.FRAME_HEADER
    archive_dir.mkdir()
    (archive_dir / "large.warc.zst").write_bytes(b"".join([*frames, skippable_frame]))
    actual = rows(read_warc(spark, str(archive_dir)), "offset", "length", "payload")
    assert [row[1:] for row in actual] == list(zip(map(len, frames), payloads))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_restores_pages_with_skewed_payloads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 10)
    pages = generate_pages(40) + [
        (100 + n, "https://odd.example/", text)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    pages += [
        (500, "gone", "Not found"),
        *((500 + n, "gone", "Not found") for n in range(60)),
    ]
    write_warc(spark.createDataFrame(pages, PAGES_SCHEMA), str(tmp_path))
    records_df = read_warc(spark, str(tmp_path))
    assert rows(restore_pages(records_df)) == [
        (page_id, url, html or "") for page_id, url, html in pages
    ]
    assert rows(restore_pages(records_df.filter("page_id = 501"))) == [
        (501, "gone", None)
    ]
    assert rows(restore_pages(records_df.limit(0))) == []


def test_truncated_or_corrupt_files_raise_archive_error():
    record = format_record({"WARC-Type": "resource"}, random.Random(0).randbytes(200))
    header, compressor = build_header_and_compressor(
        [format_record({}, b"other")], level=3
    )
    content = header + compressor.compress(record)
    truncated = [content[:end] for end in range(1, len(content)) if end != len(header)]
    for corrupt_content in [
        *truncated,
        content[:-50] + b"?" + content[-49:],
        zstandard.compress(b"no record\r\n\r\n"),
    ]:
        with pytest.raises(ArchiveError):
            list(read_records([corrupt_content]))


def test_digest_mismatch_raises_error_with_file_name(spark, tmp_path):
    fields = {"WARC-Type": "response", "WARC-Payload-Digest": "sha1:" + "A" * 32}
    record = format_record(fields, format_message("HTTP/1.1 200 OK", {}, b"page"))
    Path(tmp_path, "forged.warc.zst").write_bytes(zstandard.compress(record))
    with pytest.raises(PythonException, match="forged.warc.zst: The payload"):
        read_warc(spark, str(tmp_path)).collect()


def test_stored_pages_match_reference(spark, medium_dir):
    assert rows(queries.archived_pages(spark, medium_dir)) == expected_report(
        rows(stored(medium_dir, "pages"))
    )
