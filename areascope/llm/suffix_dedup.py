"""Exact substring deduplication: remove every long repeated passage from a corpus using a sparse suffix array.

1. Each window of `min_bytes` bytes is assigned an anchor within it (`anchors`). Equal windows have equal anchors,
   so only the text around anchors that occur more than once can repeat. That text is extracted as a piece.
2. Pieces are shuffled by anchor. The suffixes that start at the anchors and the reversed prefixes that end there
   are sorted with a mergesort on prefix hashes, and the result is then verified (`hashed_suffixes`).
3. A window is a duplicate if another piece matches it far enough on both sides of the anchor.

To handle skew, no task needs all the pieces of a hot anchor. They are sorted in salted partitions (`part`). Each
partition's distinct segments are then re-keyed by a longer anchor, which co-locates duplicates across partitions.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areascope.llm.anchors import RUNS_SCHEMA, AnchorFinder
from areascope.llm.arrays import sizes_to_offsets, run_start_mask, chunk_by_size
from areascope.llm.columns import let, pack_row, unpack_row
from areascope.llm.hashed_suffixes import sort_suffixes
from areascope.llm.texts import to_bytes_and_offsets, map_texts
from areascope.llm.words import Words, dense_ids
from areascope.operators.skew import skew_join
from areascope.runtime import materialize

PIECES_PER_PART = 512
# Approximate batch size for suffix sorting. Each input byte needs about 20 bytes of working memory.
SORT_BYTES = 1 << 20
# Number of segments that a hot anchor's windows are split into at each level.
_STRETCHES = 7
# Rows with the same id and text get the same result, so these two columns are a sufficient join key.
_DOC_KEY = ["id", "text_hash"]
_WORD_HASH_BYTES = 4


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, passage_words: int | None = None
) -> DataFrame:
    """Return `docs` with each text's duplicate spans (`removed`) and remaining content (`kept_bytes`, `kept_text`).

    A UTF-8 byte is removed if it lies in a substring of `min_bytes` bytes that also occurs at another position, in
    the same or another text. All occurrences are removed. `removed` lists the merged spans as (`start`, `end`), end
    exclusive. A span may split a character, whose remaining bytes become U+FFFD in `kept_text`.

    A repeated passage with short words or different whitespace can fall below `min_bytes`. If `passage_words` is set,
    the `passages` column lists the merged spans of words (0-based) that lie in a repeat of that many words. They are
    found by running the same algorithm on 28-bit word hashes, and are not removed.

    Null texts are treated as empty, and texts shorter than `min_bytes` are unchanged. Long texts are not split and
    must fit in a task. Identical rows count as duplicates of each other. Ids may be null or non-unique. Other columns
    pass through unless their names collide with an output column. Empty input produces empty output.
    """
    if min_bytes < 1 or (passage_words is not None and passage_words < 1):
        raise ValueError("A repeat is at least one byte or word long.")
    keys = F.coalesce(F.col("doc_id"), F.xxhash64("text")).alias("id"), F.xxhash64(
        "text"
    ).alias("text_hash")
    texts = docs.select(*keys, "text")
    annotated = docs.select(pack_row(), *keys)
    spans = _find_repeated_spans(
        texts.filter(F.octet_length("text") >= min_bytes), min_bytes
    )
    annotated = annotated.join(materialize(_merged(spans, "removed")), _DOC_KEY, "left")
    removed_spans = F.coalesce("removed", F.array())
    kept_bytes = _remove_spans(
        F.coalesce(F.col("row.text"), F.lit("")).cast("binary"), removed_spans
    )
    output_cols = {
        "removed": removed_spans,
        "kept_bytes": kept_bytes,
        "kept_text": F.make_valid_utf8(kept_bytes.cast("string")),
    }
    if passage_words:
        annotated = annotated.join(
            materialize(
                _merged(_find_repeated_word_spans(texts, passage_words), "passages")
            ),
            _DOC_KEY,
            "left",
        )
        output_cols["passages"] = F.coalesce("passages", F.array())
    return unpack_row(annotated, output_cols)


def _find_repeated_word_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return possibly overlapping word spans that cover the repeated windows of `length` words."""
    hashed_texts = texts.select(
        *_DOC_KEY, map_texts(lambda: _hash_words, "string").alias("text")
    )
    byte_spans = _find_repeated_spans(hashed_texts, length * _WORD_HASH_BYTES)
    word_spans = byte_spans.selectExpr(
        *_DOC_KEY,
        f"ceil(start / {_WORD_HASH_BYTES}) AS start",
        f"end div {_WORD_HASH_BYTES} AS end",
    )
    return word_spans.filter(F.col("end") - F.col("start") >= length)


def _hash_words(texts: pa.Array) -> pa.Array:
    """Replace each word with a hash of `_WORD_HASH_BYTES` ASCII characters, concatenated without separators."""
    words = Words.of(texts)
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = (
        np.fromiter(map(xxhash.xxh32_intdigest, vocabulary), np.uint32) & 0x7F7F7F7F
    )
    offsets = (words.bounds * _WORD_HASH_BYTES).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(hashes[words.codes])
    )


def _find_repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the repeated windows of `length` bytes."""
    runs_by_doc = materialize(
        texts.select(
            *_DOC_KEY,
            map_texts(partial(AnchorFinder, length), RUNS_SCHEMA).alias("runs"),
        )
    )
    runs = runs_by_doc.select(*_DOC_KEY, F.inline("runs"))
    periodic_spans = runs.filter("repeats > 1").selectExpr(
        *_DOC_KEY, "start", f"start + repeats * windows + {length - 1} AS end"
    )

    levels = [
        _assign_partitions(
            _extract_run_bytes(
                texts, _filter_shared_anchors(runs.drop("repeats")), length
            )
        )
    ]
    segment_width = length
    while not (
        hot_pieces := levels[-1].filter(F.col("occurrences") > PIECES_PER_PART)
    ).isEmpty():
        segment_width = max(segment_width // _STRETCHES, 1)
        levels.append(
            _assign_partitions(
                _filter_shared_anchors(
                    materialize(
                        _deduplicate_segments(hot_pieces, segment_width, length)
                    )
                )
            )
        )

    pieces = (
        reduce(DataFrame.unionByName, levels)
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
    )
    return pieces.mapInArrow(
        partial(_mark_repeats, length=length), periodic_spans.schema
    ).unionByName(periodic_spans)


def _filter_shared_anchors(rows: DataFrame) -> DataFrame:
    """Keep the rows whose anchor occurs more than once, and add its count as `occurrences`."""
    shared_anchors = (
        rows.groupBy("anchor")
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    return skew_join(
        rows,
        materialize(shared_anchors),
        ["anchor"],
        spread_by="id",
        size="occurrences",
    )


def _extract_run_bytes(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Extract the `bytes` covered by each run's windows."""
    fields = ["anchor", "occurrences", "start", "lead"]
    runs_by_doc = runs.groupBy(*_DOC_KEY).agg(
        F.collect_set(F.struct(*fields, "windows")).alias("runs")
    )

    def extract_piece(data: Column, run: Column) -> Column:
        run_bytes = F.substring(data, run["start"] + 1, run["windows"] + (length - 1))
        return F.struct(
            *(run[name].alias(name) for name in fields), run_bytes.alias("bytes")
        )

    pieces = let(
        F.col("text").cast("binary"),
        lambda data: F.transform("runs", lambda run: extract_piece(data, run)),
    )
    return texts.join(runs_by_doc, _DOC_KEY).select(*_DOC_KEY, F.inline(pieces))


def _assign_partitions(pieces: DataFrame) -> DataFrame:
    """Salt each anchor's pieces into partitions. Any assignment gives the same result, provided it is materialized."""
    num_partitions = F.ceil(F.col("occurrences") / PIECES_PER_PART)
    return materialize(
        pieces.withColumn(
            "part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), num_partitions)
        )
    )


def _deduplicate_segments(pieces: DataFrame, width: int, length: int) -> DataFrame:
    """Split pieces into segments of at most `width` windows and deduplicate them within each partition.

    Dropped segments have a duplicate in their own partition, so they are already marked there. Windows are identified
    by how far before the anchor they start. The new anchor represents all the bytes common to a segment's windows.
    """
    lead = F.col("lead")
    min_lookback = F.col("lead") - (F.octet_length("bytes") - length)
    distinct_pieces = pieces.repartition("anchor", "part").dropDuplicates(
        ["anchor", "part", "lead", "bytes"]
    )
    exploded = distinct_pieces.withColumn(
        "reach",
        F.explode(F.sequence(min_lookback - min_lookback % width, lead, F.lit(width))),
    )
    lookback = F.col("reach")
    lookback_low = F.greatest(lookback, min_lookback)
    lookback_high = F.least(lookback + (width - 1), lead)
    segments = exploded.select(
        *_DOC_KEY,
        "anchor",
        "part",
        F.xxhash64(
            "anchor",
            lookback,
            F.substring("bytes", lead - lookback + 1, length - width + 1),
        ).alias("longer_anchor"),
        (F.col("start") + lead - lookback_high).alias("start"),
        lookback_high.alias("lead"),
        F.substring(
            "bytes", lead - lookback_high + 1, lookback_high - lookback_low + length
        ).alias("bytes"),
    ).dropDuplicates(["anchor", "part", "lead", "bytes"])
    return segments.select(
        *_DOC_KEY, F.col("longer_anchor").alias("anchor"), "start", "lead", "bytes"
    )


def _mark_repeats(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the span covered by each piece's repeated windows, if any. All contain the anchor, so they form one span."""
    for pieces, partition_sizes in _rebatch_by_partition(batches, SORT_BYTES // length):
        data, offsets = to_bytes_and_offsets(pieces["bytes"])
        leads = pieces["lead"].to_numpy()
        suffix_starts = offsets[:-1] + leads
        forward = sort_suffixes(
            _suffixes(data, suffix_starts, offsets[1:] - suffix_starts), partition_sizes
        )
        backward = sort_suffixes(
            _suffixes(data[::-1], len(data) - suffix_starts, leads), partition_sizes
        )
        min_lookback = np.full(len(leads), length)
        max_lookback = np.full(len(leads), -1)
        for lookback in range(leads.max() + 1):
            window_ids = dense_ids(
                _prefix_class_ids(*backward, lookback) * (len(leads) + 1)
                + _prefix_class_ids(*forward, length - lookback)
            )
            is_duplicate = np.bincount(window_ids)[window_ids] > 1
            min_lookback[is_duplicate & (max_lookback < 0)] = lookback
            max_lookback[is_duplicate] = lookback
        anchor_positions = pieces["start"].to_numpy() + leads
        spans = {name: pieces[name] for name in _DOC_KEY} | {
            "start": anchor_positions - max_lookback,
            "end": anchor_positions - min_lookback + length,
        }
        yield pa.record_batch(spans).filter(max_lookback >= 0)


def _rebatch_by_partition(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted pieces to about `rows` rows without splitting a partition. Yields (batch, partition sizes)."""
    remainder = None
    for batch in batches:
        buffered = batch if remainder is None else pa.concat_batches([remainder, batch])
        starts = np.flatnonzero(
            run_start_mask(buffered["anchor"].to_numpy(), buffered["part"].to_numpy())
        )
        sizes = np.diff(starts)
        for chunk in chunk_by_size(sizes, rows):
            yield buffered[starts[chunk.start] : starts[chunk.stop]], sizes[chunk]
        remainder = buffered[starts[-1] :]
    if remainder is not None:
        yield remainder, np.array([len(remainder)])


def _suffixes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a zero-padded matrix with one row per suffix and each byte value incremented by one."""
    width = lengths.max() + 1
    symbols = np.concatenate([data + np.uint16(1), np.zeros(width, np.uint16)])
    return sliding_window_view(symbols, width)[starts] * (
        np.arange(width) < lengths[:, None]
    )


def _prefix_class_ids(order: np.ndarray, shared: np.ndarray, length: int) -> np.ndarray:
    """Assign the same class id to suffixes in a partition that share their first `length` bytes."""
    class_ids = np.empty_like(order)
    class_ids[order] = sizes_to_offsets(shared < length)[1:]
    return class_ids


def _merged(spans: DataFrame, name: str) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into the sorted array column `name`."""
    doc_window = Window.partitionBy(*_DOC_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.distinct().withColumn(
        "opens", F.coalesce(F.col("start") > previous_max_end, F.lit(True))
    )
    with_run_ids = flagged.withColumn("run", F.count_if("opens").over(doc_window))
    merged_spans = with_run_ids.groupBy(*_DOC_KEY, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged_spans.groupBy(*_DOC_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias(name)
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return `data` with the given byte spans removed."""

    def extract_gaps(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.octet_length(text_bytes))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    # `array_join` only accepts strings. Casting between string and binary preserves the bytes.
    return F.array_join(let(data, extract_gaps), "").cast("binary")
