"""Align the output of two tokenizers on the same texts, for distillation or vocabulary transfer.

`align_tokens` processes each text independently (`galloping`). `count_links` computes the document frequency of each
linked id pair, and `score_links` joins those counts back to the documents. Text is never shuffled, and counts are
partially aggregated in each task, so a pair that occurs in every document costs only one row per task.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areascope.llm.arrays import (
    to_list_array,
    run_start_mask,
    sizes_to_parent_indices,
    to_struct_array,
    chunk_by_size,
)
from areascope.llm.galloping import TokenPairs, Tokens, align_by_offsets
from areascope.llm.texts import to_bytes_and_offsets
from areascope.llm.token_bytes import PairEncoder, TokenizerFile
from areascope.operators.skew import skew_join
from areascope.runtime import materialize, materialize_as_parquet

# Approximate chunk size for alignment. Each input byte needs about 60 bytes of working memory.
CHUNK_BYTES = 2 << 20
# Each pair count takes under 100 bytes.
MAX_BROADCAST_PAIRS = 1_000_000
OUTPUT_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "groups": "string",
    "links": "array<struct<a: int, b: int>>",
    "id_pairs": "array<struct<a_id: int, b_id: int, links: int>>",
}

_PAIR_KEY = ["a_id", "b_id"]
_COUNTS_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
)
# Separator after an id in `groups`: within a side, after A's side, after a group, and after a text's last group.
_SEPARATORS = ",", "|", ";", ""


def align_tokens(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    outputs: Sequence[str] = tuple(OUTPUT_TYPES),
) -> DataFrame:
    """Return `doc_id`, the counts `n_a`, `n_b`, `n_groups` and `n_links`, and the `outputs` for each row of `docs`.

    Both tokenizers (`TokenizerFile`, read on the driver) encode the text with a leading space and treat special
    token strings as plain text. Tokens are split into groups at the byte offsets where both have a token boundary.
    A token from A and a token from B are linked if their byte ranges overlap. The available outputs are:

    - `a_ids`, `b_ids`: the token ids.
    - `groups`: the token ids by group, formatted as `a1,a2|b1;a3|b2,b3`.
    - `links`: the 0-based positions (`a`, `b`) of linked tokens, sorted.
    - `id_pairs`: each distinct linked (`a_id`, `b_id`) with its number of `links`, sorted.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip it byte for byte. Long
    texts are not split and must fit in a task. Document ids may be null or non-unique, other columns are ignored,
    and empty input produces empty output.
    """
    if unknown := set(outputs) - OUTPUT_TYPES.keys():
        raise ValueError(f"Unknown outputs: {', '.join(sorted(unknown))}")
    # Broadcast plain tuples so that executors can deserialize them without this package installed.
    files = [astuple(TokenizerFile.read(path)) for path in (a_path, b_path)]
    broadcast_state = docs.sparkSession.sparkContext.broadcast({"files": files})
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    schema = ", ".join(
        [_COUNTS_SCHEMA, *(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)]
    )
    return texts.mapInArrow(
        partial(_align_batches, shared=broadcast_state, outputs=outputs), schema
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the `documents` containing each linked (`a_id`, `b_id`) and flag the most frequent pairs per `a_id`.

    The pairs flagged `is_best`, including ties, map A's vocabulary to B's. Duplicate rows are counted separately.
    """
    counts = (
        aligned.select(F.inline("id_pairs"))
        .groupBy(*_PAIR_KEY)
        .agg(F.count("*").alias("documents"))
    )
    # Each window partition is bounded by the size of the other vocabulary.
    return counts.withColumn(
        "is_best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace `id_pairs` in the output of `align_tokens` with scores based on corpus-wide pair frequency.

    `n_best` counts the links whose pair is flagged `is_best`, and `count_sum` sums `documents` over every link's pair
    (see `count_links`). Both are 0 for a row without tokens. `aligned` is computed only once.
    """
    materialized = materialize_as_parquet(
        aligned.withColumn("row_id", F.monotonically_increasing_id())
    )
    with_counts = _with_pair_counts(
        materialized.select("row_id", F.inline("id_pairs")),
        materialize(count_links(materialized)),
    )
    scores = with_counts.groupBy("row_id").agg(
        F.sum(F.when(F.col("is_best"), F.col("links"))).alias("n_best"),
        F.sum(F.col("links") * F.col("documents")).alias("count_sum"),
    )
    return (
        materialized.drop("id_pairs")
        .join(scores, "row_id", "left")
        .drop("row_id")
        .fillna(0, ["n_best", "count_sum"])
    )


def _with_pair_counts(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Join `counts` to `pairs`, broadcasting the most frequent pairs that fit the limit and shuffling only the rest."""
    frequency_bucket = F.length(F.bin("documents"))
    histogram = sorted(counts.groupBy(frequency_bucket).count().collect(), reverse=True)
    num_broadcast_buckets = sum(
        total <= MAX_BROADCAST_PAIRS
        for total in accumulate(size for _, size in histogram)
    )
    if num_broadcast_buckets == len(histogram):
        return pairs.join(F.broadcast(counts), _PAIR_KEY)
    is_frequent = frequency_bucket > histogram[num_broadcast_buckets][0]
    frequent_counts = F.broadcast(counts.filter(is_frequent))
    rare_counts = counts.filter(~is_frequent)
    rare_pairs = skew_join(
        pairs.join(frequent_counts, _PAIR_KEY, "left_anti"),
        rare_counts,
        _PAIR_KEY,
        spread_by="row_id",
        size="documents",
    )
    return pairs.join(frequent_counts, _PAIR_KEY).unionByName(rare_pairs)


def _align_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, outputs: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the aligner there preserves its encoder's word cache.
    if "aligner" not in shared.value:
        shared.value["aligner"] = _Aligner(
            [TokenizerFile(*fields) for fields in shared.value["files"]]
        )
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        ):
            columns = shared.value["aligner"](batch["text"][chunk], outputs)
            yield pa.record_batch({"doc_id": batch["doc_id"][chunk], **columns})
        pa.default_memory_pool().release_unused()


class _Aligner:
    def __init__(self, files: Sequence[TokenizerFile]):
        self._encode = PairEncoder(files)
        self._ids = max(
            len(vocabulary.spellings) for vocabulary in self._encode.vocabularies
        )
        self._labels = pa.array(
            f"{token_id}{separator}"
            for token_id in range(self._ids)
            for separator in _SEPARATORS
        )

    def __call__(
        self, texts: pa.Array, outputs: Sequence[str]
    ) -> dict[str, pa.Array | np.ndarray]:
        a, b = self._encode(texts)
        group_ends, links = align_by_offsets(a, b)
        count_inputs = {"n_a": a, "n_b": b, "n_groups": group_ends, "n_links": links}
        output_builders = {
            "a_ids": lambda: pa.ListArray.from_arrays(a.bounds, a.ids),
            "b_ids": lambda: pa.ListArray.from_arrays(b.bounds, b.ids),
            "groups": lambda: self._groups(a, b, group_ends),
            "links": lambda: _link_positions(a, b, links),
            "id_pairs": lambda: self._id_pairs(a, b, links),
        }
        counts = {
            name: np.diff(items.bounds).astype(np.int64)
            for name, items in count_inputs.items()
        }
        return counts | {name: output_builders[name]() for name in outputs}

    def _groups(self, a: Tokens, b: Tokens, group_ends: TokenPairs) -> pa.Array:
        a_labels = a.ids * len(_SEPARATORS)
        b_labels = b.ids * len(_SEPARATORS)
        a_labels[group_ends.a] += _SEPARATORS.index("|")
        b_labels[group_ends.b] += _SEPARATORS.index(";")
        b_labels[b.bounds[1:][b.counts > 0] - 1] += 1
        sizes = np.column_stack(
            [np.diff(group_ends.a, prepend=-1), np.diff(group_ends.b, prepend=-1)]
        ).ravel()
        is_a = np.repeat(np.tile([True, False], len(group_ends.a)), sizes)
        labels = np.empty(len(is_a), np.int32)
        labels[np.flatnonzero(is_a)], labels[np.flatnonzero(~is_a)] = a_labels, b_labels
        data, offsets = to_bytes_and_offsets(self._labels.take(labels))
        text_offsets = offsets[a.bounds + b.bounds].astype(np.int32)
        return pa.StringArray.from_buffers(
            len(a.counts), pa.py_buffer(text_offsets), pa.py_buffer(data)
        )

    def _id_pairs(self, a: Tokens, b: Tokens, links: TokenPairs) -> pa.Array:
        keys = np.sort(
            (
                sizes_to_parent_indices(np.diff(links.bounds)) * self._ids
                + a.ids[links.a]
            )
            * self._ids
            + b.ids[links.b]
        )
        run_starts = np.flatnonzero(run_start_mask(keys))
        text_indices, a_ids, b_ids = np.unravel_index(
            keys[run_starts], (len(a.counts), self._ids, self._ids)
        )
        pairs = {
            "a_id": a_ids,
            "b_id": b_ids,
            "links": np.diff(run_starts, append=len(keys)),
        }
        return to_list_array(
            text_indices,
            len(a.counts),
            to_struct_array({name: pairs[name].astype(np.int32) for name in pairs}),
        )


def _link_positions(a: Tokens, b: Tokens, links: TokenPairs) -> pa.Array:
    text_indices = sizes_to_parent_indices(np.diff(links.bounds))
    a_positions = (links.a - a.bounds[text_indices]).astype(np.int32)
    b_positions = (links.b - b.bounds[text_indices]).astype(np.int32)
    return pa.ListArray.from_arrays(
        links.bounds, to_struct_array({"a": a_positions, "b": b_positions})
    )
