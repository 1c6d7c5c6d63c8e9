"""Candidate pruning for large buckets in the Jaccard join (`jaccard_join`).

Pages that share a template land in the same bucket without being similar. Two filters, neither of which has false
negatives, avoid shuffling their texts for pairwise comparison.

1. Frequency filter. A set can only overlap on shingles that also occur in another group. This bounds the size of
   its matches and usually rules them all out. In a similar pair, the smaller set is `open`: its bound is at least
   its own size.
2. Sketch filter. The remaining members are compared by one-bit parity sketches, one batch of blocks (`shelf`) at a
   time. A text is sent to a block pair only if its sketch is close to another sketch in that pair.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.llm.arrays import chunk_by_size
from areascope.llm.parity_sketches import (
    JaccardSimilarity,
    bit_sketches,
    fold_to_common_width,
    hash_shingle_sets,
)
from areascope.llm.texts import CHUNK_BYTES, map_texts
from areascope.operators.skew import lookup_join
from areascope.runtime import group_without_coalescing, materialize

BLOCKS_PER_SHELF = 32

# Bit flags for the `kind` column. Two members that share a flag cannot contribute a new edge.
_CLOSED, _SETTLED = 1, 2
_KINDS = 4
_TEXT_KEY = ["doc_id", "text_hash"]
_SHINGLE_AGG_ALIASES = {"min": "group", "max": "last_group", "count": "holders"}
_SHINGLE_COUNTS_SCHEMA = (
    "shingle bigint, group bigint, last_group bigint, holders bigint"
)
_CANDIDATE_BLOCKS_SCHEMA = (
    "doc_id bigint, group bigint, hub bigint, block bigint, partner bigint"
)


def filter_candidate_members(
    members: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep the members (`doc_id`, `hub`, `weight`, `group`) whose shingle counts allow a match in another group.

    Adds the shingle set `size` and `largest_partner`, an upper bound on the size of a similar set. A member with
    multiple texts gets one row per text.
    """
    set_size = map_texts(
        lambda: lambda chunk: pa.array(hash_shingle_sets(chunk, similarity.width)[1]),
        "bigint",
    )
    member_texts = _with_text_hash(texts).join(
        members.select("doc_id", "group").distinct(), "doc_id"
    )
    member_texts = materialize(member_texts.withColumn("size", set_size))
    exclusive_counts = materialize(
        _count_exclusive_shingles(member_texts, similarity.width)
    )
    text_stats = lookup_join(
        member_texts.drop("text"),
        exclusive_counts,
        ["group"],
        "left",
        spread_by="doc_id",
        size="holders",
    )
    numerator, denominator = similarity.threshold.as_integer_ratio()
    bound_expr = f"(size - coalesce(private, 0)) * {denominator + numerator} div {numerator} - size AS largest_partner"
    with_bounds = materialize(
        members.join(text_stats.selectExpr(*_TEXT_KEY, "size", bound_expr), "doc_id")
    )

    min_open_size = F.min(
        F.when(F.col("largest_partner") >= F.col("size"), F.col("size"))
    ).alias("smallest_open")
    hub_stats = with_bounds.groupBy("hub").agg(
        F.count("*").alias("members"), min_open_size
    )
    return (
        with_hub_stats(with_bounds, hub_stats)
        .filter("largest_partner >= smallest_open")
        .select(*with_bounds.columns)
    )


def build_candidate_tiles(
    members: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    block_bytes: int,
) -> DataFrame:
    """Assign the output of `filter_candidate_members` to tiles, returning `doc_id`, `group` and `tile`.

    Any two similar members from different groups share at least one tile.
    """
    sketch = map_texts(
        lambda: partial(bit_sketches, width=similarity.width), "array<bigint>"
    ).alias("sketch")
    sketches = (
        _with_text_hash(texts)
        .join(members, _TEXT_KEY, "left_semi")
        .select(*_TEXT_KEY, sketch)
    )
    replicated = _explode_partner_buckets(
        _assign_blocks(members, block_bytes).join(sketches, _TEXT_KEY)
    )
    tiles = group_without_coalescing(
        replicated.withColumn("tile", _tile_key("shelf")).drop("partner"), "tile"
    )
    candidates = tiles.applyInArrow(
        lambda tile: _find_candidate_blocks(tile, similarity), _CANDIDATE_BLOCKS_SCHEMA
    )
    return candidates.select("doc_id", "group", _tile_key("block").alias("tile"))


def with_hub_stats(members: DataFrame, hub_stats: DataFrame) -> DataFrame:
    """Join each member to the statistics of its `hub`. `hub_stats` must include a `members` count column."""
    return lookup_join(
        members,
        materialize(hub_stats),
        ["hub"],
        "inner",
        spread_by="doc_id",
        size="members",
    )


def _with_text_hash(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text_hash", F.xxhash64("text"))


def _count_exclusive_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Count each group's `private` shingles: those found in all of its texts (`holders`) and in no other group.

    Counts are pre-aggregated map-side, so a shingle common to the whole bucket shuffles only one row per chunk.
    """
    partial_counts = texts.select("group", "text").mapInArrow(
        partial(_count_shingles, width=width), _SHINGLE_COUNTS_SCHEMA
    )
    aggs = (
        F.min("group").alias("group"),
        F.max("last_group").alias("last_group"),
        F.sum("holders").alias("holders"),
    )
    exclusive_shingles = (
        partial_counts.groupBy("shingle").agg(*aggs).filter("group = last_group")
    )
    counts = exclusive_shingles.groupBy("group", "holders").agg(
        F.count("*").alias("private")
    )
    return counts.join(
        texts.groupBy("group").agg(F.count("*").alias("holders")), ["group", "holders"]
    )


def _count_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        ):
            shingles, sizes = hash_shingle_sets(batch["text"][chunk], width)
            postings = pa.table(
                {
                    "shingle": shingles.view(np.int64),
                    "group": np.repeat(batch["group"][chunk], sizes),
                }
            )
            counts = postings.group_by("shingle", use_threads=False).aggregate(
                [("group", agg) for agg in _SHINGLE_AGG_ALIASES]
            )
            yield from counts.rename_columns(
                {f"group_{agg}": name for agg, name in _SHINGLE_AGG_ALIASES.items()}
            ).to_batches()


def _assign_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each hub's members into separate `blocks` per kind, flagging its largest group as `_SETTLED`."""
    group_sizes = members.groupBy("hub", "group").agg(F.count("*").alias("members"))
    largest_group = F.max(F.struct("members", "group"))["group"].alias("largest")
    with_stats = with_hub_stats(
        members,
        group_sizes.groupBy("hub").agg(
            F.sum("members").alias("members"), largest_group
        ),
    )
    kind_expr = f"if(largest_partner < size, {_CLOSED}, 0) + if(group = largest, {_SETTLED}, 0) AS kind"
    classified = materialize(with_stats.selectExpr(*members.columns, kind_expr))
    block_counts = (
        F.expr(f"ceil(sum(if(kind = {kind}, weight, 0)) / {block_bytes})")
        for kind in range(_KINDS)
    )
    hub_stats = classified.groupBy("hub").agg(
        F.count("*").alias("members"), F.array(*block_counts).alias("blocks")
    )
    block_idx = F.pmod(F.xxhash64("hub", "doc_id"), F.col("blocks")[F.col("kind")])
    index_cols = {"block": block_idx, "shelf": F.floor(block_idx / BLOCKS_PER_SHELF)}
    return with_hub_stats(classified, hub_stats).withColumns(
        {name: idx * _KINDS + F.col("kind") for name, idx in index_cols.items()}
    )


def _explode_partner_buckets(members: DataFrame) -> DataFrame:
    """Replicate each member once per `partner` shelf it must be compared with."""
    kind_pairs = members.select(
        "*", F.posexplode("blocks").alias("other", "count")
    ).filter("kind & other = 0 AND count > 0")
    partner_expr = f"explode(sequence(other, (count - 1) div {BLOCKS_PER_SHELF} * {_KINDS} + other, {_KINDS}L)) AS partner"
    return kind_pairs.selectExpr(
        "doc_id",
        "group",
        "hub",
        "block",
        "shelf",
        "size",
        "largest_partner",
        "sketch",
        partner_expr,
    )


def _tile_key(place: str) -> Column:
    return F.xxhash64("hub", F.least(place, "partner"), F.greatest(place, "partner"))


def _find_candidate_blocks(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Pair each member of one or two shelves with every `partner` block that has a sketch within the Hamming bound."""
    groups, blocks, shelves = (
        tile[name].to_numpy() for name in ("group", "block", "shelf")
    )
    sizes, max_sizes = (
        tile[name].to_numpy().astype(np.int64) for name in ("size", "largest_partner")
    )
    sketches = fold_to_common_width(tile["sketch"].combine_chunks())
    block_ids, block_idx = np.unique(blocks, return_inverse=True)
    is_candidate = np.zeros((len(tile), len(block_ids)), bool)
    right_rows = np.flatnonzero(shelves == shelves.max())
    for row in np.flatnonzero(shelves == shelves.min()).tolist():
        is_eligible = (
            (groups[right_rows] != groups[row])
            & (sizes[right_rows] <= max_sizes[row])
            & (sizes[row] <= max_sizes[right_rows])
        )
        eligible_rows = right_rows[is_eligible]
        hamming = np.bitwise_count(sketches[eligible_rows] ^ sketches[row]).sum(
            axis=1, dtype=np.int64
        )
        matched_rows = eligible_rows[
            hamming <= similarity.max_difference(sizes[row], sizes[eligible_rows])
        ]
        is_candidate[row, block_idx[matched_rows]] = is_candidate[
            matched_rows, block_idx[row]
        ] = True
    member_idx, partner_idx = np.nonzero(is_candidate)
    return (
        tile.select(["doc_id", "group", "hub", "block"])
        .take(member_idx)
        .append_column("partner", [block_ids[partner_idx]])
    )
