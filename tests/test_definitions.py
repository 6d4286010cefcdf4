"""Tests that every job with a SQL definition returns the same result as that definition."""

import re
from functools import partial

import pytest

from matchframe.catalog import JOBS
from matchframe.definitions import get_sql_definition
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_matches_definition,
    submit_selected_jobs,
    get_physical_plan,
    session_settings,
)

parametrize_sql_jobs = pytest.mark.parametrize(
    "job", [job for job in JOBS.values() if get_sql_definition(job)]
)


def compare(spark, data_dir, job):
    result_df = job(spark, data_dir)
    assert_matches_definition(result_df, job, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )


@pytest.fixture(scope="module")
def sample_comparisons(request, spark, sample_dir):
    return submit_selected_jobs(request, partial(compare, spark, sample_dir))


@pytest.fixture(scope="module")
def awkward_comparisons(request, spark, awkward_dir):
    with session_settings(spark, LARGE_SCALE_CONF):
        return submit_selected_jobs(request, partial(compare, spark, awkward_dir))


@parametrize_sql_jobs
def test_matches_sql_on_sample_tables(sample_comparisons, job):
    sample_comparisons[job].result()


@parametrize_sql_jobs
def test_matches_sql_on_edge_cases_with_large_scale_conf(awkward_comparisons, job):
    awkward_comparisons[job].result()
