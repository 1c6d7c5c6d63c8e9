"""Upserts and deletes on plain Parquet, with write cost proportional to the change rather than the table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascope.runtime import rebalance
from areascope.sinks.versioned import CHANGE_LABEL, VersionedTable

NUM_BUCKETS = 4096


class KeyedTable:
    """A merge-on-read table, stored as a base snapshot plus subsequent deltas.

    A delta replaces all rows for the keys it contains, so writes are idempotent and a stream can safely replay
    a batch after a restart. After `max_changes` deltas, the table is compacted into a new snapshot.
    `schema` is only required to read the table before its first write.
    """

    def __init__(
        self,
        table: VersionedTable,
        keys: Sequence[str],
        schema: str | None = None,
        max_changes: int = 16,
    ):
        self._table = table
        self._schema = schema and f"{schema}, deleted boolean, change_no int"
        self._keys = list(keys)
        self._max_changes = max_changes

    def upsert(self, df: DataFrame, withdrawn: DataFrame | None = None) -> None:
        """Replace all rows for the keys in `df`, and delete keys that are in `withdrawn` but not in `df`."""
        delta = df.withColumn("deleted", F.lit(False))
        if withdrawn is not None:
            tombstones = withdrawn.select(*self._keys, F.lit(True).alias("deleted"))
            delta = delta.unionByName(tombstones, allowMissingColumns=True)
        change_no = len(self._live_versions())
        writer = self._laid_out(delta.withColumn("change_no", F.lit(change_no))).write
        self._table.publish(writer.parquet, CHANGE_LABEL if change_no else None)
        if change_no >= self._max_changes:
            self.replace(self.read())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df` as a new snapshot."""
        self._table.write(
            self._laid_out(
                df.withColumns({"deleted": F.lit(False), "change_no": F.lit(0)})
            )
        )

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        return self._merged().filter(~F.col("deleted")).drop("deleted", "change_no")

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df

    def _merged(self) -> DataFrame:
        spark = self._table.spark
        versions = self._live_versions()
        if not versions:
            return (
                spark.createDataFrame([], self._schema).limit(0)
                if self._schema
                else self._table.read()
            )
        snapshot = (
            spark.read.schema(self._schema) if self._schema else spark.read
        ).parquet(versions[-1])
        if len(versions) == 1:
            return snapshot
        deltas = spark.read.schema(snapshot.schema).parquet(*versions[:-1])
        latest_per_key = deltas.groupBy(*self._keys).agg(
            F.max("change_no").alias("change_no")
        )
        unchanged = snapshot.join(latest_per_key, self._keys, "left_anti")
        updated = deltas.join(latest_per_key, [*self._keys, "change_no"], "left_semi")
        return unchanged.unionByName(updated).select(*snapshot.columns)

    def _live_versions(self) -> list[str]:
        """Return the delta paths, newest first, followed by the path of their base snapshot."""
        paths = []
        for path in self._table.versions():
            paths.append(path)
            if not path.endswith(f"-{CHANGE_LABEL}"):
                break
        return paths


class BucketedTable(KeyedTable):
    """A keyed table whose files are sorted by a hash bucket of one column, enabling data skipping on reads."""

    def __init__(
        self, table: VersionedTable, keys: Sequence[str], schema: str, bucket_by: str
    ):
        super().__init__(table, keys, f"{schema}, bucket int")
        self._bucket = F.pmod(F.hash(bucket_by), F.lit(NUM_BUCKETS))

    def read_buckets_of(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows in the buckets that the rows of `lookup_df` hash to."""
        buckets = [
            bucket for (bucket,) in lookup_df.select(self._bucket).distinct().collect()
        ]
        return self.read().filter(F.col("bucket").isin(buckets)).drop("bucket")

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return rebalance(
            df.withColumn("bucket", self._bucket), "bucket"
        ).sortWithinPartitions("bucket")
