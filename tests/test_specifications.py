"""Tests that each job with reference SQL matches its result and uses scalable physical plans."""

import re

import pytest

from cartloom.plans import discover_jobs, get_reference_sql
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_reference_query,
    stored_plans,
)

JOBS = [job for job in discover_jobs().values() if get_reference_sql(job)]


@pytest.fixture(scope="module", autouse=True)
def plans():
    with stored_plans() as recorded:
        yield recorded


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(runs, data_dir, plans, job):
    run = runs[job]
    assert_same_rows(
        run.rows,
        run_reference_query(get_reference_sql(job), data_dir, run.result.columns),
    )
    plans.append(get_physical_plan(run.result))
    while plans:
        assert not re.search("Cartesian|NestedLoop|EvalPython", plans.pop())
