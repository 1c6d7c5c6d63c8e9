"""Jobs that validate delivered CSV files line by line and load them into typed tables.

Input comes from the `csv_files` table, or from the file or directory at `csv_dir` if given.
Each line is one record. With `multiline`, quoted fields in `csv_dir` files may contain line breaks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.operators.ranking import top_per_group
from areascope.sinks.typed_tables import TypedTables
from areascope.sinks.versioned import Output
from areascope.sources.delimited import (
    drop_header,
    explode_lines,
    parse_bridge_lines,
    count_header_fields,
    infer_columns,
    read_csv_lines,
    parse_rent_lines,
)
from areascope.sources.tables import InputError, Tables


def rent_csv_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Parse rent files into typed rows and flag invalid lines. Reads from `csv_dir` if given."""
    lines = parse_rent_lines(
        drop_header(_load_lines(spark, data_dir, csv_dir, "rent", multiline))
    )
    return lines.select(
        "file_id", "row_no", "district", F.col("rent").cast("double"), "status"
    )


def bridge_csv_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Parse district-to-code files into numbered rows and flag invalid lines. Reads from `csv_dir` if given."""
    lines = parse_bridge_lines(
        drop_header(_load_lines(spark, data_dir, csv_dir, "bridge", multiline))
    )
    return lines.select("file_id", "row_no", "district", "postal_code", "status")


def csv_schema_inference(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Infer each file's schema to detect numeric columns that would load as strings."""
    lines = _load_lines(spark, data_dir, csv_dir, "any", multiline)
    return infer_columns(lines, count_header_fields(lines))


def csv_table_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Load CSV files of any schema and size into typed tables, using their headers as column names.

    A single version of `csv_tables` contains the tables, their catalog and the lines rejected for having the wrong
    field count (see `TypedTables`). Returns one row per cell, read back from the written tables.
    """
    lines = _load_lines(spark, data_dir, csv_dir, "any", multiline)
    versioned_table = Output(spark, output_dir).table("csv_tables")
    return TypedTables(
        spark,
        versioned_table.publish(lambda folder: TypedTables(spark, folder).write(lines)),
    ).cells()


def _load_lines(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None,
    file_kind: str,
    multiline: bool,
) -> DataFrame:
    if csv_dir:
        return read_csv_lines(spark, csv_dir, file_kind, multiline)
    if multiline:
        raise InputError(
            "multiline needs csv_dir, since the records of csv_files are single lines"
        )
    files = (
        Tables(spark, data_dir)
        .read("csv_files")
        .select("file_id", "file_kind", "file_name", "csv_text")
    )
    return explode_lines(top_per_group(files, ["file_id", "file_kind"], ["file_id"]))
