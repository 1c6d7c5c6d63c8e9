"""Store a tokenized corpus as ORC files.

The `tokens` directory has one row per document, sorted by id within and across its files (shards). ORC stores
token ids with integer run-length encoding, in stripes that can be read in parallel. Row indexes and a Bloom
filter on `doc_id` let readers skip files, stripes and row groups that cannot contain a given document.

The `shards` directory records each shard's start offset in the global token stream. It is written last, so its
presence marks the store as complete.
"""

import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from areascope.functions.values import create_literal_df
from areascope.llm.arrays import sizes_to_offsets, chunk_by_size
from areascope.llm.tokenizing import TextEncoder
from areascope.runtime import collect_bounded, materialize

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.write.format": "0.12",
    "orc.stripe.size": 32 << 20,
    "orc.create.index": True,
    "orc.row.index.stride": 1000,
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": 0.01,
}
# Caps the shard metadata table (four numbers per shard), which is collected and broadcast.
MAX_SHARDS = 2_000_000

_CHUNK_BYTES = 4 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, n_docs bigint, n_tokens bigint, shard_start bigint"


def write_tokens(
    docs_df: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text, append `end_id`, and write a token store to `folder`, which must not already contain one.

    The tokenizer file is read on the driver. A null or empty text produces only `end_id`. All rows are written:
    duplicate ids are ordered by text hash, and null ids sort last. Other columns are ignored, and empty input
    produces an empty store.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    sort_keys = F.asc_nulls_last("doc_id"), "tie"
    sorted_df = (
        texts_df.withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shared = spark.sparkContext.broadcast(
        {"tokenizer": Tokenizer.from_file(tokenizer_path)}
    )
    encoded_df = sorted_df.mapInArrow(
        partial(_encode_shard, shared=shared, end_id=end_id), _TOKENS_SCHEMA
    )
    with _limit_arrow_batch_size(spark):
        encoded_df.write.options(**ORC_OPTIONS).orc(f"{folder}/tokens")

    shard_stats = (
        _rows(spark, folder).groupBy("shard").agg(F.count("*"), F.sum("n_tokens"))
    )
    shard_stats = sorted(collect_bounded(shard_stats, MAX_SHARDS, "shards"))
    starts = accumulate((n_tokens for _, _, n_tokens in shard_stats), initial=0)
    create_literal_df(
        spark,
        [(*stats, start) for stats, start in zip(shard_stats, starts)],
        _SHARDS_SCHEMA,
    ).write.orc(f"{folder}/shards")


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read `doc_id`, `start` (global token offset), `n_tokens` and `ids`, optionally filtered to `doc_ids`."""
    tokens_df = _rows(spark, folder)
    if doc_ids is not None:
        tokens_df = tokens_df.filter(F.col("doc_id").isin(list(doc_ids)))
    shards_df = (
        spark.read.schema(_SHARDS_SCHEMA)
        .orc(f"{folder}/shards")
        .select("shard", "shard_start")
    )
    joined_df = tokens_df.join(F.broadcast(shards_df), "shard")
    return joined_df.selectExpr(
        "doc_id", "shard_start + offset AS start", "n_tokens", "ids"
    )


def checksum_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Eagerly read the whole store, replacing `ids` with `ids_crc32`, the CRC-32 of the ids as little-endian uint32."""

    @F.arrow_udf("bigint")
    def compute_checksums(token_ids: pa.Array) -> pa.Array:
        values = token_ids.flatten().to_numpy().astype("<i4", copy=False)
        offsets = sizes_to_offsets(pc.list_value_length(token_ids).to_numpy()).tolist()
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )

    with _limit_arrow_batch_size(spark):
        return materialize(
            read_tokens(spark, folder)
            .withColumn("ids_crc32", compute_checksums("ids"))
            .drop("ids")
        )


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower Spark's 64 MB Arrow batch size, unless the session sets one explicitly.

    Each task holds several off-heap copies of a batch.
    """
    is_unset = spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None
    if is_unset:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _CHUNK_BYTES * 3 // 4)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_ARROW_BATCH_BYTES_CONF)


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{folder}/tokens")


def _encode_shard(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = TextEncoder(shared.value["tokenizer"], end_id)
    shard_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _CHUNK_BYTES
        ):
            token_ids = shared.value["encoder"](batch["text"][chunk])
            offsets = tokens_written + token_ids.offsets.to_numpy().astype(np.int64)
            columns = {
                "doc_id": batch["doc_id"][chunk],
                "shard": np.full(len(token_ids), shard_id, np.int32),
            }
            yield pa.record_batch(
                columns
                | {
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": token_ids,
                }
            )
            tokens_written = offsets[-1]
    pa.default_memory_pool().release_unused()
