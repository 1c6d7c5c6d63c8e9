"""Format conversations as training text with a loss mask, validated by a round trip through the template parser."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from areascope.llm.chat_grammar import parse_chat, render_turn, unescape
from areascope.operators.ranking import with_global_row_number
from areascope.operators.skew import lookup_join
from areascope.runtime import materialize

# A conversation is split only if it exceeds these limits, so that no single task or row has to hold all of it.
TURNS_PER_SECTION = 1024
CHARS_PER_PART = 1 << 18

_ROWS_PER_BATCH = 256
_TURN_COLUMNS = "conv_id", "turn", "role", "text"
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "loss_mask": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_FIRST_PASS_SCHEMA = pa.schema(
    {"audit": pa.struct(_AUDIT_SCHEMA), "set_aside": pa.struct(_FORMATTED_SCHEMA)}
)


def format_chats(
    turns_df: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as one `text` per conversation (see `chat_grammar`).

    Each turn is parsed back and escaped further until it matches its source. `loss_mask` lists the (`start`, `end`)
    span, in code points, of each message from `trained_roles`. A conversation is split only if it exceeds
    `TURNS_PER_SECTION` turns or `CHARS_PER_PART` characters. It is split at turn boundaries into rows ordered by
    `section` and `part`. If `is_whole` is true, the row is guaranteed to contain the entire conversation.

    Turn numbers are used only for ordering, with nulls last. Ties are broken by role and text, and duplicate rows
    are kept as separate turns. A null role or text is treated as empty, and a single message is never split or
    truncated. Rows with a null `conv_id` form one conversation. Other columns are ignored, and empty input
    produces an empty result.
    """
    content_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    sectioned_df = _with_sections(
        turns_df.select(
            F.col("conv_id").cast("bigint").alias("conv_id"), "turn", *content_cols
        )
    )
    sorted_df = sectioned_df.repartition("conv_id", "section").sortWithinPartitions(
        "conv_id", "section", *_turn_order()
    )
    return sorted_df.mapInArrow(
        partial(_format_batches, trained_roles=set(trained_roles)),
        from_arrow_schema(_FORMATTED_SCHEMA),
    )


def audit_chats(formatted_df: DataFrame) -> DataFrame:
    """Parse `format_chats` output into counts and checksums per `conv_id` for reconciliation with the source.

    `n_turns` counts the turns, and `turns_sha256` hashes every role and text, each followed by a newline.
    `loss_chars` and `loss_sha256` cover the unescaped text in the loss mask, and `formatted_chars` the whole output.

    `formatted_df` is evaluated once, and unsplit conversations are audited without a shuffle. Hashing is sequential,
    so the parts of a split conversation are deferred to a second pass that streams them through a single task.
    """
    first_pass_df = materialize(
        formatted_df.select(*_FORMATTED_SCHEMA.names).mapInArrow(
            _audit_whole_chats, from_arrow_schema(_FIRST_PASS_SCHEMA)
        )
    )
    audited_df, deferred_df = (
        first_pass_df.where(F.col(name).isNotNull()).select(f"{name}.*")
        for name in _FIRST_PASS_SCHEMA.names
    )
    deferred_df = deferred_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return audited_df.union(
        deferred_df.mapInArrow(_audit_split_chats, from_arrow_schema(_AUDIT_SCHEMA))
    )


def _turn_order() -> list[Column | str]:
    return [F.asc_nulls_last("turn"), "role", "text"]


def _with_sections(rows: DataFrame) -> DataFrame:
    """Add each turn's `section` number and an `alone` flag marking single-section conversations.

    Turns of long conversations are numbered in one distributed sort, regardless of how `turn` values are distributed.
    """
    # Wrap the ID in a struct to make the join key null-safe.
    rows = rows.withColumn("conversation", F.struct("conv_id"))
    counts_df = rows.groupBy("conversation").agg(F.count("*").alias("turns"))
    counts_df = materialize(counts_df.where(F.col("turns") > TURNS_PER_SECTION))
    unsplit_exprs = ["0L AS section", "true AS alone"]
    if counts_df.isEmpty():
        return rows.selectExpr(*_TURN_COLUMNS, *unsplit_exprs)
    with_ids_df = rows.withColumn("row_id", F.monotonically_increasing_id())
    with_counts_df = lookup_join(
        with_ids_df,
        counts_df,
        ["conversation"],
        "left",
        spread_by="row_id",
        size="turns",
    )
    long_chats_df = materialize(with_counts_df.dropna(subset="turns"))
    numbered_df = with_global_row_number(
        long_chats_df, ["conv_id", *_turn_order(), "row_id"], "position"
    )
    offsets_df = materialize(
        numbered_df.groupBy("conversation", "turns").agg(
            F.min("position").alias("first")
        )
    )
    with_offsets_df = lookup_join(
        numbered_df.drop("turns"),
        offsets_df,
        ["conversation"],
        "inner",
        spread_by="position",
        size="turns",
    )
    split_df = with_offsets_df.selectExpr(
        *_TURN_COLUMNS, f"(position - first) div {TURNS_PER_SECTION}", "false"
    )
    return (
        with_counts_df.where("turns IS NULL")
        .selectExpr(*_TURN_COLUMNS, *unsplit_exprs)
        .union(split_df)
    )


def _format_batches(
    batches: Iterator[pa.RecordBatch], trained_roles: set[str]
) -> Iterator[pa.RecordBatch]:
    parts = (
        (
            conv_id,
            section,
            part_idx,
            is_only_section and part_idx == 0 and len(text) < CHARS_PER_PART,
            text,
            mask,
        )
        for (conv_id, section, is_only_section), turns in groupby(
            _rows(batches), itemgetter("conv_id", "section", "alone")
        )
        for part_idx, (text, mask) in enumerate(_render_parts(turns, trained_roles))
    )
    return _to_record_batches(parts, _FORMATTED_SCHEMA)


def _render_parts(
    turns: Iterable[dict], trained_roles: set[str]
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    fragments, mask, length = [], [], 0
    for turn in turns:
        if length >= CHARS_PER_PART:
            yield "".join(fragments), mask
            fragments, mask, length = [], [], 0
        header, body, footer = render_turn(turn["role"], turn["text"])
        if turn["role"] in trained_roles:
            mask.append((length + len(header), length + len(header) + len(body)))
        fragments += header, body, footer
        length += len(header) + len(body) + len(footer)
    yield "".join(fragments), mask


def _audit_whole_chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def audit_or_defer(row: dict) -> tuple:
        return (
            ((row["conv_id"], *_compute_audit_stats([row])), None)
            if row["is_whole"]
            else (None, row)
        )

    return _to_record_batches(map(audit_or_defer, _rows(batches)), _FIRST_PASS_SCHEMA)


def _audit_split_chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversations = groupby(_rows(batches), itemgetter("conv_id"))
    return _to_record_batches(
        ((conv_id, *_compute_audit_stats(parts)) for conv_id, parts in conversations),
        _AUDIT_SCHEMA,
    )


def _compute_audit_stats(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        for role, text in parse_chat(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_mask"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, pa.struct(schema)))
