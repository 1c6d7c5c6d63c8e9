"""Parse CSV data from table rows or files of any size into numbered, validated lines.

Line numbers are derived from position in the source file, so rules that reference them give the same result
under any partitioning.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.functions.text import (
    PLAIN_DECIMAL,
    PLAIN_INTEGER,
    null_unless_matches,
    to_postal_code,
)
from areascope.functions.values import evaluate_once
from areascope.operators.ranking import top_per_group
from areascope.operators.skew import lookup_join
from areascope.runtime import materialize
from areascope.sources.quoted_records import read_records
from areascope.sources.text_files import read_lines

# Key columns shared by all versions of a file.
FILE_SERIES_KEYS = ["file_kind", "file_name"]

# Positional field names for each file kind. Headers vary between providers and are ignored.
RENT_FIELDS = ("district", "rent")
BRIDGE_FIELDS = ("district", "postal_code")

# Placeholders that providers use for missing values.
MISSING_VALUES = ("", "n/a")

_CSV_GLOB = "*.[cC][sS][vV]{,.gz,.bz2}"
_LINES_PER_PART = 10_000
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'


def read_csv_lines(
    spark: SparkSession, path: str, file_kind: str, multiline: bool = False
) -> DataFrame:
    """Read a UTF-8 file, or the `.csv` files under a directory, in the same format as `explode_lines`.

    Partition directories such as `file_kind=rent/file_id=7` set those columns; only the first file per pair is kept.
    Otherwise the kind defaults to `file_kind` and the ID to a hash of the path. `file_name` is the file's path.
    If `multiline` is set, quoted fields may contain line breaks. No task holds a whole file in memory.
    """

    def extract_partition_value(name: str) -> Column:
        return F.nullif(F.regexp_extract("uri", f".*/{name}=([^/]*)/", 1), F.lit(""))

    lines = (read_records if multiline else read_lines)(spark, path, _CSV_GLOB)
    files = lines.groupBy("uri").agg(
        F.count("*").alias("lines"),
        F.coalesce(
            extract_partition_value("file_id").cast("bigint"), F.xxhash64("uri")
        ).alias("file_id"),
        F.coalesce(extract_partition_value("file_kind"), F.lit(file_kind)).alias(
            "file_kind"
        ),
        F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B"))).alias("file_name"),
    )
    files = materialize(top_per_group(files, ["file_id", "file_kind"], ["uri"]))
    enriched = lookup_join(
        lines, files, ["uri"], "inner", spread_by="line_no", size="lines"
    )
    return _with_fields(
        enriched.select("file_id", "file_kind", "file_name", "line_no", "line")
    )


def get_latest_file_versions(files: DataFrame) -> DataFrame:
    """Return the latest file for each kind and name, even if it is empty."""
    return top_per_group(
        files, FILE_SERIES_KEYS, [F.desc("issued_at"), F.desc("file_id")]
    )


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode `csv_text` into one row per non-empty `line`, with its `line_no` and `fields`.

    The header is line 0. Lines are repartitioned to distribute large files across tasks.
    """
    passthrough_columns = [column for column in files.columns if column != "csv_text"]
    lines = files.select(
        *passthrough_columns,
        F.posexplode(_split_lines(F.col("csv_text"))).alias("line_no", "line"),
    )
    return _with_fields(
        lines.repartition("file_id", F.expr(f"line_no div {_LINES_PER_PART}"))
    )


def drop_header(lines: DataFrame) -> DataFrame:
    """Drop each file's header and replace `line_no` with a zero-based `row_no`."""
    rows = lines.filter(F.col("line_no") > 0).withColumn(
        "line_no", (F.col("line_no") - 1).cast("bigint")
    )
    return rows.withColumnRenamed("line_no", "row_no")


def explode_data_lines(files: DataFrame) -> DataFrame:
    """Explode `csv_text` into one row per `line` after the header, with its `row_no` and `fields`."""
    return drop_header(explode_lines(files))


def count_header_fields(lines: DataFrame) -> DataFrame:
    """Materialize the `file_id`, `file_name` and header field count (`width`) of each file with a header."""
    headers = lines.filter(F.col("line_no") == 0)
    return materialize(
        headers.select("file_id", "file_name", F.size("fields").alias("width"))
    )


def parse_rent_lines(lines: DataFrame) -> DataFrame:
    """Parse the rent lines from `explode_data_lines` into `district`, `rent` and `status`.

    `rent` remains a string so it can be averaged without floating-point rounding errors.
    """
    lines = _with_named_fields(lines.filter(F.col("file_kind") == "rent"), RENT_FIELDS)
    rent_text = F.trim("rent")
    rent = null_unless_matches(rent_text, PLAIN_DECIMAL)
    return lines.withColumns(
        {
            "rent": rent,
            "status": _validation_status(
                rent.isNull() & ~rent_text.isin(*MISSING_VALUES), "bad_rent"
            ),
        }
    )


def parse_bridge_lines(lines: DataFrame) -> DataFrame:
    """Parse the district-to-code lines from `explode_data_lines` into `district`, `postal_code` and `status`."""
    lines = _with_named_fields(
        lines.filter(F.col("file_kind") == "bridge"), BRIDGE_FIELDS
    )
    code = to_postal_code(F.trim("postal_code"))
    return lines.withColumns(
        {"postal_code": code, "status": _validation_status(code.isNull(), "bad_code")}
    )


def filter_accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return lines.filter(F.col("status") == "ok")


def rejected_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the lines that failed validation, with their source location and rejection reason."""
    return lines.filter(F.col("status") != "ok").select(
        "file_id",
        "file_name",
        "row_no",
        F.col("status").alias("reason"),
        "line",
        *extra_columns,
    )


def infer_columns(lines: DataFrame, header_widths: DataFrame) -> DataFrame:
    """Return the name, narrowest compatible type, row count and missing count of each column in each file.

    Lines from `explode_lines` are ignored unless their field count matches the header's (`count_header_fields`).
    """
    lines_with_width = lookup_join(
        lines,
        header_widths.drop("file_name"),
        ["file_id"],
        "inner",
        spread_by="line_no",
    )
    valid_lines = lines_with_width.filter(F.size("fields") == F.col("width"))
    cells = valid_lines.select(
        "file_id", "line_no", F.posexplode("fields").alias("col_no", "field")
    )
    is_data = F.col("line_no") > 0
    value = F.trim("field")
    has_value = is_data & ~value.isin(*MISSING_VALUES)
    # Avoid string-valued aggregates here so Spark uses hash aggregation instead of sorting the cells.
    counts = cells.groupBy(
        "file_id", "col_no", F.when(~is_data, F.col("field")).alias("header")
    ).agg(
        F.count_if(is_data).alias("rows"),
        F.count_if(has_value).alias("filled"),
        F.count_if(has_value & value.rlike(PLAIN_INTEGER)).alias("integers"),
        F.count_if(has_value & value.rlike(PLAIN_DECIMAL)).alias("numbers"),
    )
    return counts.groupBy("file_id", "col_no").agg(
        F.max("header").alias("column_name"),
        F.when(F.sum("filled") == 0, "empty")
        .when(F.sum("filled") == F.sum("integers"), "integer")
        .when(F.sum("filled") == F.sum("numbers"), "float")
        .otherwise("text")
        .alias("inferred_type"),
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("filled")).alias("missing_count"),
    )


def _with_named_fields(lines: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Expand `fields` into named columns, which are null if empty or if the line has the wrong field count."""
    is_complete = F.size("fields") == len(names)
    columns = {
        name: F.when(is_complete, F.nullif(F.get("fields", i), F.lit("")))
        for i, name in enumerate(names)
    }
    return lines.withColumns({"complete": is_complete, **columns}).drop("fields")


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", evaluate_once(_split_fields(F.col("line"))))


def _validation_status(is_invalid: Column, reason: str) -> Column:
    return (
        F.when(~F.col("complete"), "bad_fields")
        .when(F.col("district").isNull(), "no_district")
        .when(is_invalid, reason)
        .otherwise("ok")
    )


def _split_lines(text: Column) -> Column:
    return F.array_remove(F.split(text, r"\A\x{FEFF}|\r?\n"), "")


def _split_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )
