"""Check that corpus queries with a SQL definition match DuckDB's result for that SQL."""

import duckdb
import pyarrow as pa
import pytest

from areascope import definitions
from areascope.llm import queries
from tests.support import assert_tables_equal, stored


@pytest.mark.parametrize("name", sorted(definitions.names() & vars(queries).keys()))
def test_query_matches_duckdb_on_stored_tables(spark, medium_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.register(table, stored(medium_dir, table))
        expected = pa.table(connection.sql(definitions.build_query(name)))
    assert_tables_equal(getattr(queries, name)(spark, medium_dir), expected)
