"""Run streaming queries into tables, with checkpoints for recovery.

Rows may be duplicated or arrive months late and must still be counted exactly once, so these streams have no
watermark. State therefore grows with the number of ids and is stored in RocksDB rather than on the heap.

By default, a query processes the available data and returns. If `every` is set to a trigger interval such as
'1 minute', the query polls for new files until it is stopped.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from areascope.runtime import materialize
from areascope.sinks.keyed import KeyedTable
from areascope.sinks.versioned import Output

FILES_PER_BATCH = 1000

Transform = Callable[[DataFrame], DataFrame]

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = Lock()


def deduplicate_stream(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream on the given key columns.

    Spark shuffles all rows for a key to one task before comparing them. Deduplicating each Arrow batch first
    keeps heavily duplicated keys from skewing the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch.select(keys).to_pandas().duplicated().to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable()).dropDuplicates(
        list(keys)
    )


def append_rows(
    df: DataFrame,
    output: Output,
    name: str,
    every: str | None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append the stream to a Parquet table exactly once, and return the table."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", output.path(name))
        .partitionBy(*partition_by)
    )
    _run_queries({name: writer}, output, every)
    return (
        output.spark.read.schema(df.schema)
        .parquet(output.path(name))
        .select(*df.columns)
    )


def append_batches(
    df: DataFrame,
    transform: Transform,
    output: Output,
    name: str,
    schema: str,
    every: str | None,
) -> DataFrame:
    """Transform each micro-batch, append it to a table exactly once, and return all committed versions.

    Unlike a stream, a micro-batch can be counted, so a join in `transform` can split that batch's hot keys.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_output = output.labelled(f"batch{batch_id}")
        if batch_output.holds(name):
            # The batch must still be consumed to advance the stream's state.
            batch_df.count()
        else:
            batch_output.write(name, transform(materialize(batch_df)))

    _run_queries({name: df.writeStream.foreachBatch(append_batch)}, output, every)
    return output.spark.read.schema(schema).parquet(*output.table(name).versions())


def upsert_rows(
    df: DataFrame,
    output: Output,
    name: str,
    keys: Sequence[str],
    every: str | None,
    **upstream: DataStreamWriter,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a keyed table, and return the table.

    The `upstream` writers produce this stream's input. They run first, or concurrently if `every` is set.
    """
    table = KeyedTable(output.table(name), keys, df.schema.toNullable().toDDL())
    _run_queries(
        upstream | {name: foreach_batch_writer(df, table.upsert)}, output, every
    )
    return table.read()


def run_foreach_batch(
    df: DataFrame,
    output: Output,
    name: str,
    process_batch: Callable[[DataFrame], None],
    every: str | None,
) -> None:
    """Run `foreach_batch_writer` with a checkpoint under `name`."""
    _run_queries({name: foreach_batch_writer(df, process_batch)}, output, every)


def foreach_batch_writer(
    df: DataFrame, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build an update-mode writer that calls `process_batch`. A micro-batch may be replayed after a restart."""
    return df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )


def _run_queries(
    writers: Mapping[str, DataStreamWriter], output: Output, every: str | None
) -> None:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = []
    try:
        for name, writer in writers.items():
            writer = writer.option(
                "checkpointLocation", output.path(f"checkpoints/{name}")
            ).trigger(**trigger)
            with _use_rocksdb_state_store(output.spark):
                queries.append(writer.start())
            if not every:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so that a query copies them at startup."""
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
