"""Check that every job with an SQL definition matches the result of running that SQL in DuckDB."""

from functools import partial

import pytest

from areascope import definitions
from areascope.jobs import all_jobs
from areascope.operators import skew
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    append_input_tables,
    run_concurrently,
)

JOBS = all_jobs()

pytestmark = pytest.mark.parametrize("name", sorted(definitions.names() & JOBS.keys()))


def compare(spark, data_dir: str, name: str) -> None:
    expected = run_reference_sql(data_dir, name)
    assert expected.num_rows > 0
    assert_tables_equal(JOBS[name](spark, data_dir), expected)


@pytest.fixture(scope="module")
def on_stored_tables(request, spark, medium_dir):
    yield from run_concurrently(request, partial(compare, spark, medium_dir))


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, tmp_path_factory):
    data_dir = append_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=0)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ROWS_PER_PIECE", 20)
        patch.setattr(skew, "will_be_broadcast", lambda df: False)
        yield from run_concurrently(request, partial(compare, spark, data_dir))


def test_matches_reference_sql_on_stored_tables(on_stored_tables, name):
    on_stored_tables[name].result()


def test_matches_reference_sql_on_edge_cases_with_salted_joins(on_awkward_tables, name):
    on_awkward_tables[name].result()
