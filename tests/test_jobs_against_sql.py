"""Check each job that has reference SQL against DuckDB on typical, edge-case and empty tables."""

import importlib
import importlib.util

import pytest

from crashlens.cli import find_jobs
from tests.comparing import assert_matches_sql, get_physical_plan


def _get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS = {name: job for name, job in find_jobs().items() if _get_reference_sql(job)}


@pytest.fixture(scope="module", autouse=True)
def head_start(request, start):
    for item in request.session.items:
        if item.function is test_job_matches_its_statement:
            params = item.callspec.params
            start(
                JOBS[params["name"]],
                request.getfixturevalue(f"{params['data_dir']}_dir"),
            )


def test_reference_sql_is_discovered():
    assert len(JOBS) >= 56


@pytest.mark.parametrize("data_dir", ["medium", "odd", "empty"], indirect=True)
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_its_statement(start, name, data_dir):
    result_df = start(JOBS[name], data_dir).result()
    assert_matches_sql(result_df, data_dir, _get_reference_sql(JOBS[name]))
    plan = get_physical_plan(result_df)
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in plan
