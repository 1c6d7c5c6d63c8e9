"""Schemas, readers and schema validation for the input tables."""

import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VENUE_RECORD_SCHEMA = "venue string, venue_latitude double, venue_longitude double, category string, postal_code bigint"

SCHEMAS = {
    "postal_pages": "page_id bigint, url string, fetched_at timestamp, html string",
    "csv_files": (
        "file_id bigint, file_kind string, file_name string, city string, issued_at timestamp, csv_text string"
    ),
    "name_rules": (
        "rule_id bigint, applies_to string, file_id bigint, find_regex string, new_text string, "
        "first_row bigint, last_row bigint"
    ),
    "venue_responses": (
        "response_id bigint, postal_code bigint, latitude double, longitude double, fetched_at timestamp, "
        "body string"
    ),
    "postal_areas": "postal_code bigint, city string, latitude double, longitude double",
    "rent_reports": "report_id bigint, city string, district string, rent double, reported_at timestamp",
    "district_codes": "row_no bigint, city string, district string, postal_code bigint",
    "venues": f"venue_id bigint, {_VENUE_RECORD_SCHEMA}, updated_at timestamp",
    "venue_changes": f"change_id bigint, venue_id bigint, change_kind string, {_VENUE_RECORD_SCHEMA}, changed_at timestamp",
    "gazetteer": "entry_id bigint, place string, country string, priority bigint, latitude double, longitude double",
    "address_lookups": "lookup_id bigint, address string, requested_at timestamp",
    "saved_centroids": "cluster_no int, category string, weight double",
}


class InputError(ValueError):
    """Raised when an input table is missing or does not match its declared schema."""


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def stream_files(
    spark: SparkSession, folder: str, name: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet file or directory `name` under `folder`, oldest files first."""
    # Spark requires a plain streaming path to be a directory, but a glob can also match a single file.
    pattern = f"{escape_glob(folder)}/{{{name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark skips files more than a week older than the latest file seen.
    return reader.option("maxFileAge", "36500d").parquet(pattern)


@dataclass(frozen=True)
class Tables:
    """A directory of input tables, each stored as a Parquet file or directory named `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read_once(self, name: str, key: str, *columns: str) -> DataFrame:
        """Read and deduplicate `key` and `columns`. Rows sharing a key are assumed to be exact duplicates."""
        # Joins add a null filter on the join key. Applying it here lets all uses in a plan share a single shuffle.
        return (
            self.read(name)
            .select(key, *columns)
            .filter(f"{key} IS NOT NULL")
            .distinct()
        )

    def spread(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition `df` before expensive processing if its source table has too few splits to use the cores."""
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df
            if 2 * self.read(name).rdd.getNumPartitions() > parallelism
            else df.repartition(parallelism)
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read the table with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Stream the table's files, oldest first."""
        return stream_files(
            self.spark, self.folder, f"{name}.parquet", SCHEMAS[name], files_per_batch
        )

    def fingerprint(self, *names: str) -> str:
        """Hash the names, sizes and modification times of the tables' files without reading their contents."""
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load([*map(self.path, names)])
        )
        file_hash = F.xxhash64(
            F.substring_index("path", "/", -1), "length", "modificationTime"
        )
        return str(files.agg(F.bit_xor(file_hash)).first()[0])

    def check(self, *names: str) -> None:
        """Validate the tables against their declared schemas, raising one `InputError` that lists all failures."""
        errors = [error for name in names for error in self._problems(name)]
        if errors:
            raise InputError("; ".join(errors))

    def _problems(self, name: str) -> list[str]:
        try:
            actual_types = dict(self.read_as_stored(name).dtypes)
        except AnalysisException as error:
            return [f"{name} cannot be read ({error.getCondition()})"]
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(SCHEMAS[name])
        }
        return [
            f"{name}.{column} should be {data_type} but is {actual_types.get(column, 'missing')}"
            for column, data_type in expected_types.items()
            if actual_types.get(column) != data_type
        ]
