"""Versioned tables that are replaced atomically, without overwriting data.

Every write creates a new numbered subdirectory and finishes with a commit marker. Readers use the latest committed
version, so an interrupted write leaves either the old table or the new one. Directories are never renamed or
deleted, which makes this as safe on object stores as on HDFS. Each table supports one writer at a time.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from copy import copy
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from areascope.runtime import new_scratch_path, run_concurrently
from areascope.sinks.filesystem import FileSystem

# Name suffix of an incremental version, which holds only the rows changed since the previous version.
CHANGE_LABEL = "change"

_COMMIT_MARKER = "_COMMITTED"
_VERSION_PATTERN = re.compile(r"v([0-9]{9})-[0-9a-z-]+")


class VersionedTable:
    """A directory of table versions, where the latest commit is current. New versions are suffixed with `label`."""

    def __init__(self, spark: SparkSession, folder: str, label: str = "full"):
        self.spark = spark
        self.folder = str(folder)
        self.label = label
        self._files = FileSystem(spark, self.folder)

    def versions(self) -> Iterator[str]:
        """Yield the paths of committed versions, newest first."""
        for name in self._names():
            if self._files.exists(f"{self.folder}/{name}/{_COMMIT_MARKER}"):
                yield f"{self.folder}/{name}"

    def exists(self) -> bool:
        return any(self.versions())

    def current(self) -> str:
        """Return the path of the latest committed version, readable by Spark or any other tool."""
        for path in self.versions():
            return path
        raise FileNotFoundError(f"{self.folder} holds no complete version.")

    def publish(
        self, write_fn: Callable[[str], object], label: str | None = None
    ) -> str:
        """Call `write_fn` with a new version path, commit that version and return the path."""
        version_names = self._names()
        next_version = (
            int(_VERSION_PATTERN.fullmatch(version_names[0])[1]) + 1
            if version_names
            else 1
        )
        path = f"{self.folder}/v{next_version:09d}-{uuid.uuid4().hex[:8]}-{label or self.label}"
        write_fn(path)
        self._files.create_empty(f"{path}/{_COMMIT_MARKER}")
        return path

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write `df` as a new version and return a DataFrame backed by the written files."""
        path = self.publish(df.write.partitionBy(*partition_by).parquet)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current version of the table."""
        path = self.current()
        if path.endswith(f"-{CHANGE_LABEL}"):
            raise ValueError(
                f"The newest version of {self.folder} holds only changes. Read it as a KeyedTable."
            )
        return (
            self.spark.read if schema is None else self.spark.read.schema(schema)
        ).parquet(path)

    def _names(self) -> list[str]:
        return sorted(
            filter(_VERSION_PATTERN.fullmatch, self._files.names_in(self.folder)),
            reverse=True,
        )


class Output:
    """The output directory for a job's tables. Defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_scratch_path(spark)
        self.label = "full"
        self._schemas: dict[str, StructType] = {}

    def labelled(self, label: str) -> "Output":
        """Return a copy that writes to the same directory with the given version label."""
        output = copy(self)
        output.label = label
        return output

    def stage(
        self, *, reads: Sequence[str] = (), depends_on: Sequence[object] = ()
    ) -> "Output":
        """Return an output for one pipeline stage, labelled with a hash of its input versions and dependencies.

        The labels show whether a stage is complete, and rerunning a stage invalidates all downstream stages.
        """
        input_versions = [
            self.table(name).current().rsplit("/", 1)[1] for name in reads
        ]
        return self.labelled(
            hashlib.sha256(repr([*input_versions, *depends_on]).encode()).hexdigest()[
                :16
            ]
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), self.label)

    def holds(self, *names: str) -> bool:
        """Return whether all the named tables exist and their current versions have this output's label."""
        return all(
            next(self.table(name).versions(), "").endswith(f"-{self.label}")
            for name in names
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of the named table."""
        return self.table(name).read(self._schemas.get(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new version of one table and return a DataFrame backed by the written files."""
        written = self.table(name).write(df, partition_by)
        self._schemas[name] = written.schema
        return written

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return DataFrames backed by the written files."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))
