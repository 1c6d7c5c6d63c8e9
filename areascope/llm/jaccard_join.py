"""Exact Jaccard similarity self-join on word shingles, with connected components over the matching pairs.

1. Compute a parity sketch per text and size band, and use its cells as blocking keys (`parity_sketches`). Similar
   sets are guaranteed to share keys. Texts with identical sets are linked up front and reduced to one representative.
2. Count key frequencies and keep each set's rarest shared keys. Keys with the same minimum document id form one
   bucket (`hub`), so near-duplicates, which share many keys, are compared in only a few buckets.
3. Within each bucket, filter pairs by Hamming distance and verify them on their words. Each task emits only the
   edges needed to connect its texts.

Large buckets are first pruned of members with too many exclusive shingles and then searched in blocks. Two
overlapping hash partitionings connect a cluster of near-duplicates in linear time. If multiple groups remain, their
sketches determine which texts still need to be compared (`crowds`).
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascope.functions.values import nested_literal
from areascope.llm.columns import WORD_PATTERN, pack_row
from areascope.llm.crowds import (
    filter_candidate_members,
    build_candidate_tiles,
    with_hub_stats,
)
from areascope.llm.parity_sketches import (
    BANDS,
    SKETCH_SCHEMA,
    JaccardSimilarity,
    sketch_texts,
    find_spanning_edges,
)
from areascope.llm.texts import map_texts
from areascope.operators.components import connected_components
from areascope.operators.ranking import top_per_group
from areascope.operators.skew import skew_join
from areascope.runtime import group_without_coalescing, materialize

# Target bytes of text per block and approximate maximum number of texts per block. Each task holds two blocks.
BYTES_PER_BLOCK = 2 << 20
TEXTS_PER_BLOCK = 128

_MEMBER_COLUMNS = "doc_id", "hub", "weight"


def similar_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the lowest id in its connected component) for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text's shingle set contains its distinct n-grams of
    `shingle_words` words, or a single shingle of all its words if it is shorter. Two texts share an edge if their
    Jaccard index is at least `threshold`. No edge is missed, and every edge between different sets is verified.

    Texts that are null or have no words match nothing. Very long texts are not split and must fit in task memory.
    Rows with the same id form one document with the union of their edges. Rows with a null id are excluded from
    matching and get a null component. Other columns are ignored, and empty input gives an empty result.
    """
    sketches, components = _search(docs, shingle_words, threshold)
    with_components = sketches.select("doc_id", "n_shingles").join(
        components, "doc_id", "left"
    )
    return with_components.select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the lowest id, unchanged, from each of its `similar_groups`.

    If multiple rows have that id, the one with the longest text is kept. All rows with a null id are kept.
    """
    _, components = _search(docs, shingle_words, threshold)
    docs_with_id = docs.filter("doc_id IS NOT NULL").select("doc_id", pack_row())
    representatives = docs_with_id.join(
        components.filter("component < doc_id"), "doc_id", "left_anti"
    )
    deduplicated = top_per_group(
        representatives,
        ["doc_id"],
        [F.desc(F.octet_length("row.text")), F.xxhash64("row.text")],
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _search(
    docs: DataFrame, shingle_words: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the sketch of every row and the `component` of every `doc_id` that has an edge."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle holds at least one word, and the threshold is above 0 and at most 1."
        )
    similarity = JaccardSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    weight = F.least(
        F.octet_length("text") + BYTES_PER_BLOCK // TEXTS_PER_BLOCK,
        F.lit(BYTES_PER_BLOCK),
    )
    sketch = map_texts(
        lambda: partial(sketch_texts, similarity=similarity), SKETCH_SCHEMA
    )
    sketches = materialize(
        texts.select("doc_id", weight.alias("weight"), sketch.alias("sketch"))
    )
    sketches = sketches.select("doc_id", "weight", "sketch.*")

    unique_sets, duplicate_edges = _deduplicate_sets(
        sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    )
    members = _with_block_counts(_build_candidate_buckets(unique_sets, similarity))
    # This is the only shuffle of the full corpus. Later steps read only the few texts that have a candidate match.
    texts = texts.filter(F.col("text").rlike(WORD_PATTERN)).join(
        members, "doc_id", "left_semi"
    )
    texts = materialize(texts.distinct())
    if not (large_hub_members := members.filter("blocks > 1")).isEmpty():
        pruned = filter_candidate_members(
            large_hub_members.selectExpr(*_MEMBER_COLUMNS, "doc_id AS group"),
            texts,
            similarity,
        )
        members = members.filter("blocks = 1").unionByName(
            _with_block_counts(pruned.select(*_MEMBER_COLUMNS).distinct())
        )
    components = _compute_components(
        duplicate_edges.union(
            _links(texts, _assign_overlapping_tiles(members), similarity)
        )
    )
    if not (
        unresolved_members := _filter_multi_group_hubs(
            members.filter("blocks > 1"), components
        )
    ).isEmpty():
        candidates = materialize(
            filter_candidate_members(unresolved_members, texts, similarity)
        )
        edges = _links(
            texts,
            build_candidate_tiles(candidates, texts, similarity, BYTES_PER_BLOCK),
            similarity,
        )
        if not edges.isEmpty():
            components = _compute_components(components.toDF("src", "dst").union(edges))
    return sketches, components


def _deduplicate_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct shingle sets, each keyed by its lowest `doc_id`, and edges from duplicates to that id."""
    aggs = (
        F.min("doc_id").alias("doc_id"),
        F.max("weight").alias("weight"),
        F.first("keys").alias("keys"),
    )
    unique_sets = materialize(
        sketches.groupBy("fingerprint").agg(*aggs, F.count("*").alias("copies"))
    )
    duplicated_sets = unique_sets.filter("copies > 1").selectExpr(
        "fingerprint", "doc_id AS dst", "copies"
    )
    fingerprints = sketches.selectExpr("fingerprint", "doc_id AS src")
    return unique_sets, skew_join(
        fingerprints, duplicated_sets, ["fingerprint"], spread_by="src", size="copies"
    ).select("src", "dst")


def _build_candidate_buckets(
    unique_sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the members of each bucket (`hub`) with their `weight`. Any two similar sets share a bucket."""
    postings = unique_sets.select("doc_id", F.explode("keys").alias("key"))
    key_counts = postings.groupBy("key").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("hub")
    )
    shared_keys = materialize(key_counts.filter("holders > 1"))
    shared_postings = skew_join(
        postings, shared_keys, ["key"], spread_by="doc_id", size="holders"
    )
    hubs_by_frequency = F.sort_array(F.collect_list(F.struct("holders", "key", "hub")))[
        "hub"
    ]
    band = F.pmod("key", F.lit(BANDS)).cast("int").alias("band")
    bands = shared_postings.groupBy("doc_id", band).agg(hubs_by_frequency.alias("hubs"))
    n_spare_keys = nested_literal(
        list(map(similarity.spare_keys, range(BANDS))), "array<bigint>"
    )[F.col("band")]
    prefix_hubs = F.slice(
        "hubs", 1, F.greatest(F.size("hubs") - n_spare_keys, F.lit(0)).cast("int")
    )
    members = bands.select(
        "doc_id", F.explode(F.array_distinct(prefix_hubs)).alias("hub")
    ).distinct()
    weights = unique_sets.groupBy("doc_id").agg(F.sum("weight").alias("weight"))
    return members.join(weights, "doc_id")


def _with_block_counts(members: DataFrame) -> DataFrame:
    """Drop singleton hubs and add the number of `blocks` that each remaining hub needs."""
    members = materialize(members)
    n_blocks = F.ceil(F.sum("weight") / BYTES_PER_BLOCK)
    hub_stats = members.groupBy("hub").agg(
        F.count("*").alias("members"), n_blocks.alias("blocks")
    )
    return materialize(with_hub_stats(members, hub_stats.filter("members > 1")))


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Assign each member a `tile`. Multi-block hubs are hash-partitioned twice so that edges connect across blocks."""
    replicated = members.withColumn(
        "deal", F.explode(F.sequence(F.lit(0), (F.col("blocks") > 1).cast("int")))
    )
    block = F.pmod(F.xxhash64("hub", "deal", "doc_id"), "blocks")
    return replicated.select(
        "doc_id",
        F.col("doc_id").alias("group"),
        F.xxhash64("hub", "deal", block).alias("tile"),
    )


def _filter_multi_group_hubs(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of hubs that span multiple groups, each with its current `group`."""
    if members.isEmpty():
        return members
    with_groups = members.join(components, "doc_id", "left")
    with_groups = materialize(
        with_groups.select(
            *_MEMBER_COLUMNS, F.coalesce("component", "doc_id").alias("group")
        )
    )
    hub_stats = with_groups.groupBy("hub").agg(
        F.count("*").alias("members"), F.expr("min(group) < max(group) AS is_divided")
    )
    return materialize(
        with_hub_stats(with_groups, hub_stats)
        .filter("is_divided")
        .select(*with_groups.columns)
    )


def _links(
    texts: DataFrame, tiles: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return verified edges that connect similar texts from different groups within each tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        doc_ids = tile["doc_id"].to_numpy()
        tile_texts = tile["text"].combine_chunks()
        edges = np.array(
            list(find_spanning_edges(tile_texts, tile["group"].to_numpy(), similarity)),
            np.int64,
        ).reshape(-1, 2)
        return pa.table({"src": doc_ids[edges[:, 0]], "dst": doc_ids[edges[:, 1]]})

    by_tile = group_without_coalescing(texts.join(tiles, "doc_id"), "tile")
    return materialize(by_tile.applyInArrow(find_tile_edges, "src bigint, dst bigint"))


def _compute_components(links: DataFrame) -> DataFrame:
    return materialize(
        connected_components(links)
        .select("node", "component")
        .toDF("doc_id", "component")
    )
