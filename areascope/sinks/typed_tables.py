"""Write CSV files with arbitrary columns to typed Parquet tables, using their headers as column names.

Files with the same header and inferred types share a table. Lines are first staged with one partition per table
and one for rejected lines, so each line is read only once more, regardless of the number of tables.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, count, islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from areascope.functions.values import nested_literal, create_literal_df
from areascope.operators.skew import lookup_join
from areascope.runtime import (
    materialize,
    materialize_as_parquet,
    new_scratch_path,
    run_concurrently,
)
from areascope.sources.delimited import (
    MISSING_VALUES,
    drop_header,
    count_header_fields,
    infer_columns,
)

# The first two columns of every table, identifying the source file and row.
LINEAGE_COLUMNS = ("_file_id", "_row_no")
SPARK_TYPES = {
    "integer": "bigint",
    "float": "double",
    "text": "string",
    "empty": "string",
}
MAX_CONCURRENT_WRITES = 8
# Maximum number of tables in one query plan. Above this, cells are unioned and materialized in batches.
TABLES_PER_PLAN = 64

_LINES_SCHEMA = "file_id bigint, row_no bigint, fields array<string>"
_CATALOG_SCHEMA = (
    "file_id bigint, file_name string, table_name string, row_count bigint"
)
_REJECTED_SCHEMA = (
    "file_id bigint, file_name string, row_no bigint, reason string, line string"
)
_CELL_VALUE_COLUMNS = {
    "bigint": "integer_value",
    "double": "float_value",
    "string": "text_value",
}
_CELLS_SCHEMA = (
    "file_id bigint, row_no bigint, col_no int, column_name string, column_type string, "
    + ", ".join(
        f"{name} {data_type}" for data_type, name in _CELL_VALUE_COLUMNS.items()
    )
)


class TypedTables:
    """A directory with one Parquet table per CSV schema, a file-to-table catalog and the rejected lines.

    Column names come from the header (see `column_names`). Spark resolves names case-insensitively, so a name that
    collides with another or with `LINEAGE_COLUMNS` gets a suffix. Column metadata holds the exact name and type.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, str(folder)

    def write(self, lines: DataFrame) -> None:
        """Write the output of `explode_lines` as typed tables. The target directory must be empty."""
        header_widths = count_header_fields(lines)
        files = materialize(
            _build_file_schemas(infer_columns(lines, header_widths)).join(
                header_widths, "file_id"
            )
        )
        table_lookup = files.drop("columns", "file_name")
        staging_path = new_scratch_path(self.spark)
        rows = lookup_join(
            drop_header(lines),
            table_lookup,
            ["file_id"],
            "inner",
            spread_by="row_no",
            size="row_count",
        )
        _classify_rows(rows).write.partitionBy("table_name").parquet(staging_path)

        layouts = files.groupBy("table_name", "columns").agg(
            F.sum("row_count").alias("row_count")
        )
        writes = (
            partial(self._write_table, staging_path, layout)
            for layout in materialize(layouts).toLocalIterator()
        )
        for batch in _batches(
            chain([partial(self._write_accounts, staging_path, files)], writes),
            MAX_CONCURRENT_WRITES,
        ):
            run_concurrently(self.spark, *batch)

    def catalog(self) -> DataFrame:
        """Return the `file_id`, `file_name`, target `table_name` and loaded `row_count` of each file with a header."""
        return self.spark.read.schema(_CATALOG_SCHEMA).parquet(f"{self.folder}/catalog")

    def rejected_lines(self) -> DataFrame:
        """Return each `line` whose field count differs from its header's, with its file, `row_no` and `reason`."""
        return self.spark.read.schema(_REJECTED_SCHEMA).parquet(
            f"{self.folder}/rejected_lines"
        )

    def table(self, name: str) -> DataFrame:
        """Read one table, consisting of `LINEAGE_COLUMNS` and a typed column per header field."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def cells(self) -> DataFrame:
        """Unpivot and union all tables into one row per cell, with a separate value column for each type."""
        names = (
            row.table_name
            for row in self.catalog().select("table_name").distinct().toLocalIterator()
        )
        dfs = [create_literal_df(self.spark, [], _CELLS_SCHEMA)]
        for batch in _batches(names, MAX_CONCURRENT_WRITES):
            dfs += map(
                _unpivot_to_cells,
                run_concurrently(
                    self.spark, *(partial(self.table, name) for name in batch)
                ),
            )
        while len(dfs) > TABLES_PER_PLAN:
            dfs = [
                materialize_as_parquet(reduce(DataFrame.union, batch))
                for batch in _batches(dfs, TABLES_PER_PLAN)
            ]
        return reduce(DataFrame.union, dfs)

    def _write_accounts(self, staging_path: str, files: DataFrame) -> None:
        lines = self.spark.read.schema(
            f"{_REJECTED_SCHEMA}, table_name string"
        ).parquet(staging_path)
        lines.filter("table_name IS NULL").drop("table_name").write.parquet(
            f"{self.folder}/rejected_lines"
        )
        files.select("file_id", "file_name", "table_name", "row_count").write.parquet(
            f"{self.folder}/catalog"
        )

    def _write_table(self, staging_path: str, layout: Row) -> None:
        names = column_names([column.header for column in layout.columns])
        stored_names = _make_names_unique(
            [*LINEAGE_COLUMNS, *names], lambda name: name.upper().lower()
        )[len(LINEAGE_COLUMNS) :]
        typed_columns = (
            _cast_field(F.get("fields", col_no), kind).alias(
                stored_name, metadata={"column_name": name, "column_type": kind}
            )
            for (col_no, _, kind), name, stored_name in zip(
                layout.columns, names, stored_names
            )
        )
        if layout.row_count:
            lines = self.spark.read.schema(_LINES_SCHEMA).parquet(
                f"{staging_path}/table_name={layout.table_name}"
            )
        else:
            lines = create_literal_df(self.spark, [], _LINES_SCHEMA)
        lineage_columns = (
            F.col(name).alias(alias)
            for name, alias in zip(("file_id", "row_no"), LINEAGE_COLUMNS)
        )
        lines.select(*lineage_columns, *typed_columns).write.parquet(
            f"{self.folder}/{layout.table_name}"
        )


def column_names(header: Sequence[str]) -> list[str]:
    """Return unique names: empty fields become 'Unnamed: <col_no>', duplicates get the first unused '.<n>' suffix."""
    return _make_names_unique(
        [field or f"Unnamed: {col_no}" for col_no, field in enumerate(header)], str
    )


def _make_names_unique(names: Sequence[str], key: Callable[[str], str]) -> list[str]:
    used_keys = set(map(key, names))
    suffix_counters = {}
    unique_names = []
    for name in names:
        if key(name) in suffix_counters:
            name = next(
                f"{name}.{n}"
                for n in suffix_counters[key(name)]
                if key(f"{name}.{n}") not in used_keys
            )
        used_keys.add(key(name))
        suffix_counters[key(name)] = count(1)
        unique_names.append(name)
    return unique_names


def _build_file_schemas(inferred_columns: DataFrame) -> DataFrame:
    """Return each file's `columns` (header and type), the `table_name` hashed from them, and its `row_count`."""
    column = F.struct("col_no", F.col("column_name").alias("header"), "inferred_type")
    files = inferred_columns.groupBy("file_id", "row_count").agg(
        F.sort_array(F.collect_list(column)).alias("columns")
    )
    return files.withColumn(
        "table_name", F.expr("'table_' || left(sha2(to_json(columns), 256), 32)")
    )


def _classify_rows(rows: DataFrame) -> DataFrame:
    """Check field counts. Valid rows keep `fields` and `table_name`; rejected rows keep `line` and get a `reason`."""
    width_diff = F.size("fields") - F.col("width")
    accepted_columns = (
        F.when(width_diff == 0, F.col(name)).alias(name)
        for name in ("fields", "table_name")
    )
    rejected_columns = (
        F.when(width_diff != 0, F.col(name)).alias(name)
        for name in ("file_name", "line")
    )
    reason = F.when(width_diff < 0, "too_few_fields").when(
        width_diff > 0, "too_many_fields"
    )
    return rows.select(
        "file_id",
        "row_no",
        *accepted_columns,
        *rejected_columns,
        reason.alias("reason"),
    )


def _cast_field(field: Column, kind: str) -> Column:
    return F.when(~F.trim(field).isin(*MISSING_VALUES), field).cast(SPARK_TYPES[kind])


def _unpivot_to_cells(table: DataFrame) -> DataFrame:
    fields = table.schema.fields[len(LINEAGE_COLUMNS) :]

    def build_cell_sql(col_no: int) -> str:
        field_type = fields[col_no].dataType.simpleString()
        values = (
            f"c{col_no}" if data_type == field_type else f"{data_type}(NULL)"
            for data_type in _CELL_VALUE_COLUMNS
        )
        return f"struct({', '.join(map('{} AS {}'.format, values, _CELL_VALUE_COLUMNS.values()))})"

    renamed = table.toDF(
        "file_id", "row_no", *(f"c{col_no}" for col_no in range(len(fields)))
    )
    explode_sql = f"posexplode(array({', '.join(map(build_cell_sql, range(len(fields))))})) AS (col_no, cell)"
    metadata = nested_literal(
        [field.metadata for field in fields],
        "array<struct<column_name: string, column_type: string>>",
    )
    cells = renamed.selectExpr("file_id", "row_no", explode_sql).withColumn(
        "column", metadata[F.col("col_no")]
    )
    return cells.select("file_id", "row_no", "col_no", "column.*", "cell.*")


def _batches(items: Iterable, size: int) -> Iterator[list]:
    iterator = iter(items)
    while batch := list(islice(iterator, size)):
        yield batch
