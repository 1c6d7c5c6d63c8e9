"""Read text files of any size as numbered lines.

Spark splits a file into byte ranges, one per task, and exposes only the range's offset for each line. Within a
range, lines get consecutive IDs as they are read. A cumulative sum of the ranges' line counts, ordered by offset,
then converts these IDs to file line numbers without sorting or shuffling the lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areascope.operators.skew import lookup_join
from areascope.runtime import materialize, materialize_as_parquet
from areascope.sinks.filesystem import FileSystem
from areascope.sources.tables import InputError, escape_glob

RANGE_KEYS = ["uri", "offset"]


def read_lines(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read the non-empty lines of a UTF-8 file, or of all files under a directory whose names match `pattern`.

    Returns the file's `uri`, a zero-based `line_no` and the `line`. Both LF and CRLF endings are supported, and the
    final LF is optional. A leading byte order mark is dropped. `spark.sql.files.maxPartitionBytes` controls the
    byte range size and does not affect the result.
    """
    raw_lines = scan_ranges(spark, path, pattern).withColumn(
        "line", strip_trailing_cr(F.col("line"))
    )
    # Range boundaries depend on the available cores. Materialize the lines so executor loss cannot change them mid-job.
    lines = materialize_as_parquet(
        raw_lines.filter("line != ''").withColumn("id", F.monotonically_increasing_id())
    )

    ranges = lines.groupBy(*RANGE_KEYS).agg(
        F.min("id").alias("first_id"), F.count("*").alias("lines")
    )
    preceding_count = F.sum("lines").over(
        Window.partitionBy("uri").orderBy("offset")
    ) - F.col("lines")
    id_offsets = materialize(
        ranges.select(
            *RANGE_KEYS, "lines", (preceding_count - F.col("first_id")).alias("shift")
        )
    )
    joined = lookup_join(
        lines, id_offsets, RANGE_KEYS, "inner", spread_by="id", size="lines"
    )
    return joined.select("uri", (F.col("id") + F.col("shift")).alias("line_no"), "line")


def scan_ranges(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read every LF-delimited `line`, including empty ones, with its file's `uri` and its byte range's `offset`."""
    fs = FileSystem(spark, path)
    reader = spark.read.options(lineSep="\n", recursiveFileLookup=True)
    if not fs.exists(path):
        raise InputError(f"{path} does not exist")
    if fs.is_folder(path):
        reader = reader.option("pathGlobFilter", pattern)
    raw_lines = reader.text(escape_glob(path))
    return raw_lines.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).toDF(*RANGE_KEYS, "line")


def strip_trailing_cr(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
