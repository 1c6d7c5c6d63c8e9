"""The initial load may be empty. Every job must handle empty inputs, and no query plan may contain a cross join."""

import pytest

from areascope.jobs import all_jobs
from tests.support import append_input_tables, run_concurrently

JOBS = all_jobs()


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    empty_dir = append_input_tables(tmp_path_factory.mktemp("empty"))

    def run_job(name: str) -> tuple:
        result = JOBS[name](spark, empty_dir)
        return result, result.isEmpty()

    yield from run_concurrently(request, run_job)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(results, capsys, name):
    result, is_empty = results[name].result()
    assert is_empty != (name == "table_shape")
    result.explain()
    plan = capsys.readouterr().out
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
