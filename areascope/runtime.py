"""Runtime helpers for checkpointing, partitioning, bounded collects and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, Row, SparkSession

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTINGS_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="areascope-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and truncate its lineage. The result survives executor loss.

    Upstream shuffle files are removed immediately instead of waiting for garbage collection.
    """
    conf = df.sparkSession.conf
    get_shared_dir(df.sparkSession)
    # A plan captures the setting when it is created, so the session's value can be restored before execution.
    with _SETTINGS_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
        conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            df_with_cleanup = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
    return df_with_cleanup.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet so that readers get column pruning and accurate size statistics.

    A checkpoint inherits its plan's size estimate, which grows without bound across iterative joins.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rebalance(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key`, letting AQE split skewed partitions and coalesce small ones when it is enabled."""
    aqe_enabled = (
        df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return df.hint("rebalance", key) if aqe_enabled else df.repartition(key)


def group_without_coalescing(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count, so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect `df` to the driver, raising `ValueError` rather than truncating if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"There are more than {max_rows:,} {description}.")
    return rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
