"""Extract HTML tables from stored web pages.

Pages are rarely well-formed XML, so Spark's XML functions cannot parse them. A small Python UDF extracts the
requested table from each page as a grid; all further processing uses native Spark operations.
"""

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.functions.values import evaluate_once

# A table must fit in one Spark row. Exceeding this limit after span expansion raises an error; nothing is truncated.
MAX_TABLE_CELLS = 20_000_000
# Preserve control characters, because they occur in mojibake.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f\x85]+")
_MARKUP_AND_TEXT = re.compile(
    r"""
    (?: <!--.*?(?:-->|\Z)                                           # a comment
      | <(script|style)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)             # code, in which tags mean nothing
      | <(/?[a-z][^\s/>]*+) ((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+) >?  # a tag: its name and attributes
      | <[!?/][^>]*+>?                                              # a declaration
    )
    ((?:[^<]++|<(?![a-z!?/]))*+)                                    # the text up to the next of these
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SPAN = re.compile(r"""["']?\s*\+?0*([1-9][0-9]{0,8})""")
_CELL_TAGS = {"td", "th"}
_STRUCTURE_TAGS = {
    end + tag
    for tag in ("td", "th", "tr", "thead", "tbody", "tfoot")
    for end in ("", "/")
}


def with_table(pages: DataFrame, table_index: int) -> DataFrame:
    """Replace `html` with the `header` and data `rows` of the table at the zero-based `table_index`.

    Nested tables are indexed in document order. Both columns are null if the page has no such table.
    """

    @F.arrow_udf("array<array<string>>")
    def extract_grid(html: pa.Array) -> pa.Array:
        grids = [table_grid(page, table_index) for page in html.to_pylist()]
        return pa.array(grids, pa.list_(pa.list_(pa.string())))

    # Mark the UDF nondeterministic so a downstream filter does not make Spark parse each page twice.
    parsed = pages.withColumn("grid", extract_grid.asNondeterministic()("html"))
    header = F.transform(
        F.get("grid", 0),
        lambda text, i: F.coalesce(text, F.concat(F.lit("Unnamed: "), i)),
    )
    rows = F.filter("grid", lambda _, i: i > 0)
    return parsed.withColumns({"header": header, "rows": rows}).drop("html", "grid")


def fold_rows(tables: DataFrame, rows_per_record: int = 2) -> DataFrame:
    """Merge every `rows_per_record` consecutive table rows, joining each column's non-null cells with a space."""
    if rows_per_record < 1:
        raise ValueError("A record needs at least one row.")

    def build_record(start: Column) -> Column:
        rows = [F.get("rows", start + offset) for offset in range(rows_per_record)]
        return F.transform(
            "header", lambda _, i: F.concat_ws(" ", *[F.get(row, i) for row in rows])
        )

    start_indices = F.filter(
        F.transform("rows", lambda _, i: i), lambda i: i % rows_per_record == 0
    )
    return tables.withColumn(
        "rows", evaluate_once(F.transform(start_indices, build_record))
    )


def table_cells(tables: DataFrame) -> DataFrame:
    """Explode tables into one row per `page_id`, `row_no` and `col_no`, with the `header` and `cell` value."""
    rows = tables.select(
        "page_id", "header", F.posexplode("rows").alias("row_no", "cells")
    )
    cells = rows.select(
        "page_id", "header", "row_no", F.posexplode("cells").alias("col_no", "cell")
    )
    return cells.select(
        "page_id",
        F.col("row_no").cast("bigint"),
        "col_no",
        F.get("header", "col_no").alias("header"),
        "cell",
    )


def table_grid(html: str | None, table_index: int) -> list[list[str | None]] | None:
    """Parse one table into a grid as wide as its first row, repeating values across row and column spans."""
    rows = _parse_table_rows(html or "", table_index)
    if not rows:
        return None
    width = sum(_parse_spans(attributes)[0] for attributes, _ in rows[0])
    if width * len(rows) > MAX_TABLE_CELLS:
        raise ValueError(
            f"A table of {len(rows):,} rows and {width:,} columns is too large."
        )
    grid: list[dict[int, str | None]] = [{} for _ in rows]
    for row_no, cells in enumerate(rows):
        start_col = 0
        for attributes, fragments in cells:
            while start_col in grid[row_no]:
                start_col += 1
            text = (
                _WHITE_SPACE.sub(" ", "".join(map(unescape, fragments))).strip(" ")
                or None
            )
            colspan, rowspan = _parse_spans(attributes) if attributes else (1, 1)
            for spanned_row in grid[row_no : row_no + rowspan]:
                for col_no in range(start_col, min(start_col + colspan, width)):
                    spanned_row.setdefault(col_no, text)
            start_col += colspan
    return [[row.get(col_no) for col_no in range(width)] for row in grid]


def _parse_table_rows(html: str, table_index: int) -> list[list[tuple[str, list[str]]]]:
    """Return the attributes and text fragments of one table's cells, row by row. Closing tags may be missing."""
    rows, row, cell, depth = [], None, None, 0
    for _, name, attributes, text in _MARKUP_AND_TEXT.findall(html):
        tag = name.lower()
        if tag == "table":
            depth += bool(depth or table_index == 0)
            table_index -= 1
        elif depth == 1 and tag == "/table":
            break
        elif depth and tag == "/table":
            depth -= 1
        elif depth == 1 and tag in _STRUCTURE_TAGS:
            cell = [] if tag in _CELL_TAGS else None
            if tag.lstrip("/") not in _CELL_TAGS:
                row = None
            if row is None and (tag == "tr" or cell is not None):
                rows.append(row := [])
            if cell is not None:
                row.append((attributes, cell))
        if text and cell is not None:
            cell.append(text)
    return rows


def _parse_spans(attributes: str) -> tuple[int, int]:
    """Return a cell's colspan and rowspan, each defaulting to 1 if missing or not a positive number."""
    matches = {
        name.lower(): _SPAN.match(value)
        for name, value in reversed(_ATTRIBUTE.findall(attributes))
    }
    colspan, rowspan = (
        int(match[1]) if (match := matches.get(name)) else 1
        for name in ("colspan", "rowspan")
    )
    return colspan, rowspan
