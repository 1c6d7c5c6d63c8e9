"""Test helpers for building small input datasets and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from areascope import definitions
from areascope.functions.geo import EARTH_RADIUS_M
from areascope.sources.tables import SCHEMAS

METRES_PER_DEGREE = math.pi * EARTH_RADIUS_M / 180
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(offset_days: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset_days)


def body(*categories: str | None) -> str:
    """Build a JSON search response body with one venue per category."""
    items = [
        {
            "venue": {
                "id": f"v{i}",
                "name": f"Venue {i}",
                "categories": [] if name is None else [{"name": name}],
            }
        }
        for i, name in enumerate(categories)
    ]
    return json.dumps({"response": {"groups": [{"items": items}]}})


def make_venue_responses(
    categories_by_code: dict[int, Sequence[str | None]],
) -> list[tuple]:
    """Build one `venue_responses` row per postal code."""
    return [
        (code, code, 0.0, 0.0, day(0), body(*categories))
        for code, categories in categories_by_code.items()
    ]


def append_input_tables(data_dir: Path, **tables: Iterable[tuple] | pa.Table) -> str:
    """Append a Parquet file with the given rows to each named input table. Other missing tables are created empty."""
    for name, schema_ddl in SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name not in tables and table_dir.exists():
            continue
        table_dir.mkdir(parents=True, exist_ok=True)
        rows = tables.get(name, [])
        if not isinstance(rows, pa.Table):
            schema = pa.schema(
                (column, _ARROW_TYPES[data_type])
                for column, data_type in map(str.split, schema_ddl.split(","))
            )
            rows = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            )
        pq.write_table(
            rows, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        )
    return str(data_dir)


def stored(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference query in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(table_name, stored(data_dir, table_name))
        return pa.table(connection.sql(definitions.build_query(query_name)))


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, rounding floats in the sort key for a stable order. Timestamps are naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = []
    for name in columns or table.column_names:
        column = table[name]
        values.append(
            (
                column.cast(pa.timestamp("us"))
                if pa.types.is_timestamp(column.type)
                else column
            ).to_pylist()
        )
    return sorted(zip(*values), key=_row_sort_key)


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats to about nine digits."""
    assert actual.columns == (
        expected.column_names if isinstance(expected, pa.Table) else expected.columns
    )
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    assert len(actual_rows) == len(expected_rows)
    assert [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not all(map(_is_close, a, b))
    ][:3] == []


def run_concurrently(
    request: pytest.FixtureRequest, task: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Run `task` in a thread pool for the `name` parameter of every selected test that uses this fixture.

    On small inputs, runtime is dominated by query planning, which uses only one core per job.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(task, name) for name in dict.fromkeys(names)}
    pool.shutdown(cancel_futures=True)


def haversine(origins: np.ndarray, destinations: np.ndarray) -> np.ndarray:
    """Return pairwise great-circle distances in metres between two arrays of (latitude, longitude) points."""
    a = np.radians(origins)[:, None]
    b = np.radians(destinations)[None]
    hav_deltas = np.sin((b - a) / 2) ** 2
    hav_angle = (
        hav_deltas[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * hav_deltas[..., 1]
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(hav_angle.clip(0, 1)))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component using depth-first search."""
    neighbours = {node: [] for node in nodes}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    component_by_node = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = start
                stack += neighbours[node]
    return component_by_node


def _row_sort_key(row: tuple) -> list:
    def value_sort_key(value: object) -> tuple:
        if value is None or value != value:
            return (1 if value is None else 2,)
        return 0, round(value, 5) if isinstance(value, float) else value

    return [value_sort_key(value) for value in row]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and type(a) is type(b)
